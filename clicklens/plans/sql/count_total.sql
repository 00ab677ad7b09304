-- uses: clicks
SELECT count(*) AS total FROM clicks
