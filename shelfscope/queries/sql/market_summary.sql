SELECT * EXCLUDE (view_name) FROM {{ dashboard_refresh }} WHERE view_name = 'all'
