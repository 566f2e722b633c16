-- Feed records equal in key and value to an earlier record of the same partition.
SELECT partition, "offset", first_offset, octet_length(value)::INTEGER AS value_bytes
FROM (
    SELECT *, min("offset") OVER (PARTITION BY partition, key, value) AS first_offset FROM feed_messages
)
WHERE "offset" > first_offset
