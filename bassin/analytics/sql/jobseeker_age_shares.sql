SELECT now.champ, now.type_de_donnees, now.categorie, now.age_detaille, now.date, now.people AS jobseekers,
       100 * now.people
           / nullif(sum(now.people) OVER (PARTITION BY now.champ, now.type_de_donnees, now.categorie, now.date), 0)
           AS share_pct,
       100 * (now.people - earlier.people) / nullif(earlier.people, 0) AS year_change_pct
FROM jobseeker_figures now
LEFT JOIN (SELECT * REPLACE ((date + INTERVAL 1 YEAR)::DATE AS date) FROM jobseeker_figures) earlier
    USING (champ, type_de_donnees, categorie, age_detaille, date)
WHERE now.age_detaille <> 'Total'
