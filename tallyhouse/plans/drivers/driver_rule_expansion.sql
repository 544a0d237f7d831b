WITH services AS (
    SELECT city_id, driver_rules,
           unnest(if(json_valid(serv_types), serv_types, '[]')::JSON::INT[]) AS serv_type
    FROM cities
), tiers AS (
    SELECT *, unnest(if(json_valid(driver_rules), driver_rules, '[]')::JSON::JSON[]) AS tier
    FROM services
)
SELECT city_id, serv_type,
       (tier ->> 'driver_level')::INT AS driver_level,
       (tier ->> 's_proportion')::INT AS s_proportion,
       (tier ->> 'e_proportion')::INT AS e_proportion,
       (tier ->> '$.type_rules[0].type')::INT AS rule_type,
       (tier ->> '$.type_rules[0].type_proportion')::INT AS type_proportion
FROM tiers
