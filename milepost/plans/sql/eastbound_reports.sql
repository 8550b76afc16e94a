SELECT * FROM position_reports WHERE dir = 0
