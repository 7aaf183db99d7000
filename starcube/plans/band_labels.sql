-- The seven bands of every row; a NULL input takes the last label.
SELECT source_row,
       CASE WHEN obesity_rate > 25 THEN 'Alta' WHEN obesity_rate > 15 THEN 'Media' ELSE 'Baja' END AS obesity_band,
       CASE WHEN smoking_rate > 30 THEN 'Alta' WHEN smoking_rate > 20 THEN 'Media' ELSE 'Baja' END AS smoking_band,
       CASE WHEN screening_rate > 60 THEN 'Alta' WHEN screening_rate > 30 THEN 'Media' ELSE 'Baja' END
           AS screening_band,
       CASE WHEN healthcare_expenditure > 5000 THEN 'Alto' WHEN healthcare_expenditure > 2000 THEN 'Medio'
            ELSE 'Bajo' END AS expenditure_band,
       CASE WHEN average_diagnosis_age < 50 THEN 'Temprana' WHEN average_diagnosis_age < 60 THEN 'Media'
            ELSE 'Tardía' END AS diagnosis_age_band,
       CASE WHEN obesity_rate > 25 THEN 'Alta' ELSE 'Normal' END AS obesity_flag,
       CASE WHEN smoking_rate > 30 THEN 'Alta' ELSE 'Normal' END AS smoking_flag
FROM indicator_rows
