-- Key: the URL as a compact JSON string literal; value: {"url":key,"time":seconds}.
WITH quoted AS (
  SELECT url, clicked_at, '"' || replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(url, '\', '\\'), '"', '\"'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), chr(8), '\b'), chr(12), '\f'), chr(0), '\u0000'), chr(1), '\u0001'), chr(2), '\u0002'), chr(3), '\u0003'), chr(4), '\u0004'), chr(5), '\u0005'), chr(6), '\u0006'), chr(7), '\u0007'), chr(11), '\u000b'), chr(14), '\u000e'), chr(15), '\u000f'), chr(16), '\u0010'), chr(17), '\u0011'), chr(18), '\u0012'), chr(19), '\u0013'), chr(20), '\u0014'), chr(21), '\u0015'), chr(22), '\u0016'), chr(23), '\u0017'), chr(24), '\u0018'), chr(25), '\u0019'), chr(26), '\u001a'), chr(27), '\u001b'), chr(28), '\u001c'), chr(29), '\u001d'), chr(30), '\u001e'), chr(31), '\u001f') || '"' AS k
  FROM web_clicks WHERE url IS NOT NULL AND clicked_at IS NOT NULL
)
SELECT 'clicks' AS topic, k AS key,
       '{"url":' || k || ',"time":' || CAST(floor(epoch_us(clicked_at) / 1000000) AS BIGINT) || '}' AS value,
       'header_key' AS header_key, 'header_value' AS header_value
FROM quoted
