SELECT * FROM typed_offers QUALIFY dense_rank() OVER (ORDER BY snapshot_date DESC) = 2
