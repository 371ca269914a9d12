-- An expression for the rounded, capped share of the population that is fully vaccinated.
CASE WHEN population > 0 AND fully_vaccinated IS NOT NULL
    THEN least(round_even(fully_vaccinated / population * 100 * 100, 0) / 100, 100)
END
