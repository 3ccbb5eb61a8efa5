SELECT column_name, check_name, failures FROM {{ column_failures }} WHERE table_name = 'staged_listings'
