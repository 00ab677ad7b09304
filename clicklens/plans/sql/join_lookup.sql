-- uses: clicks
SELECT c.topic, c."partition", c."offset", c.url, c.event_time
FROM clicks c JOIN url_lookup l ON c.url = l.url
