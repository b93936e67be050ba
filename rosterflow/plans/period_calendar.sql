SELECT * FROM period_calendar
