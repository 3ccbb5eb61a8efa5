SELECT target_field, input_key, entry_id, predicted_value FROM prediction_cache
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY target_field, input_key)
