SELECT try(make_timestamp(time_s * 1000000)) AS event_time, * FROM position_reports
