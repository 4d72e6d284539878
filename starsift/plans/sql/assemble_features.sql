SELECT review_id, split_name, slot, feature_value FROM $feature_slots WHERE star_rating IS NOT NULL
