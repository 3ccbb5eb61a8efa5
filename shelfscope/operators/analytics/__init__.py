"""Reports over the star schema: dashboard KPIs, governed metrics and price histories."""
