SELECT * FROM position_reports WHERE seg BETWEEN 40 AND 60
