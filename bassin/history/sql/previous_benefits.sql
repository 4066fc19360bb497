SELECT * FROM typed_benefits QUALIFY dense_rank() OVER (ORDER BY snapshot_date DESC) = 2
