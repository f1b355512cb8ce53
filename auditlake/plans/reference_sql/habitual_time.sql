SELECT event_id, tc_count, tc_count >= 2 AS habitual FROM habits
