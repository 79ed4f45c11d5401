SELECT * EXCLUDE (age) FROM snapshot_chains WHERE age = 1
