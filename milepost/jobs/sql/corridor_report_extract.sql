SELECT make_timestamp(time_s * 1000000) AS event_time,
       vid, xway, seg,
       spd * 1.609344::DOUBLE AS speed_kmh,
       lane IN (0, 4) AS on_ramp
FROM position_reports
WHERE dir = 0 AND seg BETWEEN 40 AND 60 AND time_s BETWEEN -1000000000 AND 4000000000
