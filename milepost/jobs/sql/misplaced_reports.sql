SELECT make_timestamp(received_s * 1000000) AS event_time, vid, xway, seg, pos / 5280 AS pos_miles
FROM position_reports
WHERE seg != floor(pos / 5280)
