SELECT r.country, replace(r.indicatorcode, '-', '.') AS indicatorcode, s.indicatorname,
       r.targetcode, r.correlationvalue
FROM correlation_result r
LEFT JOIN series s ON s.seriescode = replace(r.indicatorcode, '-', '.')
