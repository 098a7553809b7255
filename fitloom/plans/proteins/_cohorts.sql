cohorts AS (
    SELECT row_id, taxonomy_id, topt_ave, if(topt_ave <= 10, 'low', 'med') AS cohort
    FROM organisms
    WHERE topt_ave <= 10 OR topt_ave BETWEEN 20 AND 40
)
