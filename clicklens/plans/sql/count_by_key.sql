-- uses: clicks
SELECT url, count(*) AS "count" FROM clicks GROUP BY url
