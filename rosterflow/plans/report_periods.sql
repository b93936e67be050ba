SELECT period_label, period_order, period_display, month_label, is_latest_period
FROM period_calendar
