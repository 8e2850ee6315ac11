SELECT DISTINCT key, value, partition, "offset", arrival_ts FROM messages
