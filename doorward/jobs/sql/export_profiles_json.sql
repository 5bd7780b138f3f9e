SELECT * EXCLUDE (updated_at) FROM profiles
