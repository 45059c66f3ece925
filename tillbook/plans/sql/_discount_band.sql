-- The upper edges and labels of the discount bands.
CASE
    WHEN discount = 0 THEN 'No discount'
    WHEN discount <= 0.15::DOUBLE THEN 'Low (<=15%)'
    WHEN discount <= 0.30::DOUBLE THEN 'Medium (16-30%)'
    ELSE 'High (>30%)'
END
