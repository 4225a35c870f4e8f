SELECT IMLITM AS ItemNumber,
       CAST(CAST(LANL AS DECIMAL(24,4)) / 10000 AS DECIMAL(24,4)) AS LaborCost,
       CAST(CAST(COUNCS AS DECIMAL(24,4)) / 10000 AS DECIMAL(24,4)) AS UnitCost,
       CAST(LANL AS DOUBLE) / NULLIF(CAST(COUNCS AS DOUBLE), 0) * 100 AS LaborCostPercentage
FROM f4105
