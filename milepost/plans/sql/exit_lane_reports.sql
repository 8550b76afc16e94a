SELECT * FROM position_reports WHERE lane = 4
