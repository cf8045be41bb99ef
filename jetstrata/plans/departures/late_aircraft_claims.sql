SELECT ano, codigo_operadora_do_voo, count(*) AS claims,
    count(*) FILTER (inbound IS NULL) AS without_inbound,
    count(*) FILTER (supported = claimed) AS fully_supported,
    sum(claimed)::BIGINT AS claimed_minutes, sum(supported)::BIGINT AS supported_minutes
FROM aircraft_claims GROUP BY ano, codigo_operadora_do_voo
