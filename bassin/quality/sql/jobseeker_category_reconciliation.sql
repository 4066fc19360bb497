SELECT *, if(members < length(categorie), 'incomplete', 'mismatch') AS problem
FROM (
    SELECT c.* EXCLUDE (people), c.people AS published, count(m.people)::INT AS members,
           coalesce(sum(m.people), 0)::BIGINT AS member_sum
    FROM jobseeker_figures c
    LEFT JOIN jobseeker_figures m
        ON (m.date, m.champ, m.type_de_donnees, m.age_detaille) = (c.date, c.champ, c.type_de_donnees, c.age_detaille)
        AND length(m.categorie) = 1 AND contains(c.categorie, m.categorie)
    WHERE c.categorie IN ('ABC', 'ABCDE')
    GROUP BY ALL
)
WHERE members < length(categorie) OR published <> member_sum
