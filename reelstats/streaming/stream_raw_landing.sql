-- Every topic record landed once under the UTC date of its message time.
SELECT DISTINCT strftime(msg_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS event_date,
       topic_partition, msg_offset, raw_json
FROM behavior_topic
