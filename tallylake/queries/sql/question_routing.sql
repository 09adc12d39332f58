WITH rules(section, section_order, keywords) AS (
    VALUES
        ('stock_risk', 1, 'risk|stock out|stockout|critical|run out|shortage|empty|zero|days'),
        ('overstocked', 2, 'overstock|excess|too much|surplus|holding'),
        ('regional', 3, 'europe|european|region|country|countries|germany|uk|france|spain|italy')
)
SELECT question_id, coalesce(section, 'inventory') AS section, coalesce(section_order, 4) AS section_order
FROM questions LEFT JOIN rules ON regexp_matches(lower(question), keywords)
