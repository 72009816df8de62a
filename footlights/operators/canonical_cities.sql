-- The canonical city of every alias, from the alias's last entry.
SELECT lower(alias) AS alias, folded(arg_max(city, alias_id)) AS canonical
FROM city_aliases
GROUP BY lower(alias)
