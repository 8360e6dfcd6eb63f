WITH {{cell_lookup}}
SELECT xi_rho, eta_rho, Ecosystem_Subarea, depth,
       Ecosystem_Subarea || CASE WHEN depth < -50 THEN ' (51-200m)' ELSE ' (0-50m)' END AS eco2
FROM lookup WHERE depth BETWEEN -200 AND 0
