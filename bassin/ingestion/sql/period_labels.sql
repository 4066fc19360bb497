SELECT file_id,
       unnest(['hourly', 'daily', 'weekly', 'monthly', 'quarterly', 'yearly']) AS frequency,
       unnest([strftime(landed_at, '%Y%m%d_%H'),
               strftime(landed_at, '%Y%m%d'),
               strftime(landed_at, '%Y_W%W'),
               strftime(landed_at, '%Y%m'),
               strftime(landed_at, '%Y_Q') || quarter(landed_at),
               strftime(landed_at, '%Y')]) AS period_label,
       unnest([strftime(landed_at, 'year=%Y/month=%m/day=%d/hour=%H'),
               strftime(landed_at, 'year=%Y/month=%m/day=%d'),
               strftime(landed_at, 'year=%Y/week=%V'),
               strftime(landed_at, 'year=%Y/month=%m'),
               strftime(landed_at, 'year=%Y/quarter=Q') || quarter(landed_at),
               strftime(landed_at, 'year=%Y')]) AS folder_path
FROM landed_files
