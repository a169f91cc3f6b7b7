-- One day's topic records by message time, as stored, once each.
SELECT DISTINCT topic_partition, msg_offset, msg_time AT TIME ZONE 'UTC' AS msg_time, raw_json
FROM behavior_topic
WHERE msg_time >= TIMESTAMPTZ '2024-03-09 00:00:00+00' AND msg_time < TIMESTAMPTZ '2024-03-10 00:00:00+00'
