-- Every feed record with key and value as UTF-8 text.
SELECT partition, "offset", decode(key) AS key, decode(value) AS value, timestamp FROM feed_messages
