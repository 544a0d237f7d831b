SELECT j ->> '/_id/$oid' AS business_id, logged_at,
       [(u ->> '/$oid') FOR u IN (j -> 'linked_users')::JSON[]] AS linked_users,
       from_base64(j ->> '/logo/$binary') AS logo,
       (j ->> 'instant_settlement')::BOOLEAN AS instant_settlement,
       j ->> '/pos_transaction_limit/value' AS limit_value,
       (j ->> '/pos_transaction_limit/floatValue')::DOUBLE AS limit_float,
       j ->> '/pos_transaction_limit/currency' AS limit_currency
FROM {{valid_messages}}
WHERE event_name = 'business_document' AND business_id IS NOT NULL
