-- Every spelling of a place in the updates and lookups, with its normalised name.
SELECT
    spelling,
    coalesce(array_to_string(
        [upper(word[1]) || lower(word[2:]) FOR word IN string_split(spelling, ' ') IF word != ''],
        ' '
    ), '') AS name
FROM (
    SELECT city AS spelling FROM population_updates
    UNION SELECT country FROM population_updates
    UNION SELECT city FROM history_lookups
)
WHERE spelling IS NOT NULL
