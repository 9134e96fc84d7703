-- The tweet topic read as a changelog: per key text, the record with the
-- greatest (partition, offset) wins; a null winning value deletes the key.
SELECT key_text, value, "partition", "offset"
FROM (
    SELECT decode(key) AS key_text, value, "partition", "offset",
           row_number() OVER (PARTITION BY decode(key)
                              ORDER BY "partition" DESC, "offset" DESC) AS rn
    FROM tweet_log
    WHERE key IS NOT NULL
)
WHERE rn = 1 AND value IS NOT NULL
