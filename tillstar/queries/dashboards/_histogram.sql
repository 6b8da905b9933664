-- Equal bins over a table named measured, whose rows hold a value in hundredths and the number of bins.
WITH span AS (
    SELECT bins, if(min(hundredths) = max(hundredths), 50, 0) AS margin,
        min(hundredths) - margin AS low, max(hundredths) + margin - low AS width
    FROM measured
    WHERE hundredths IS NOT NULL
    GROUP BY bins
)
SELECT bin::INT AS bin, (low + width * (bin - 1) / bins) / 100 AS lower_edge,
    (low + width * bin / bins) / 100 AS upper_edge, count(hundredths) AS members
FROM (SELECT *, unnest(range(1, bins + 1)) AS bin FROM span)
LEFT JOIN (SELECT hundredths FROM measured)
    ON (hundredths - low) * bins >= width * (bin - 1) AND ((hundredths - low) * bins < width * bin OR bin = bins)
GROUP BY ALL
