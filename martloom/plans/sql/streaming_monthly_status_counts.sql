{monthly_status_counts}
