-- Distinct six-rate tuples numbered in attribute order (NULLs last).
SELECT CAST(ROW_NUMBER() OVER (ORDER BY obesity_rate ASC NULLS LAST, smoking_rate ASC NULLS LAST,
           alcohol_consumption ASC NULLS LAST, physical_activity_rate ASC NULLS LAST,
           family_history_rate ASC NULLS LAST, breastfeeding_rate ASC NULLS LAST) AS BIGINT) AS factor_id,
       obesity_rate, smoking_rate, alcohol_consumption, physical_activity_rate,
       family_history_rate, breastfeeding_rate
FROM (SELECT DISTINCT obesity_rate, smoking_rate, alcohol_consumption, physical_activity_rate,
             family_history_rate, breastfeeding_rate
      FROM indicator_rows)
