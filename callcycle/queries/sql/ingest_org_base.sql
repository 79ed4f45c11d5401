SELECT * EXCLUDE (age) FROM org_snapshots WHERE age = 1
