"""Column names of the silver and gold layers. The published schema is in Portuguese."""

DATE = "data_do_voo"
CARRIER = "codigo_operadora_do_voo"
FLIGHT_NUMBER = "numero_de_voo_da_operadora"
ORIGIN = "aeroporto_origem"
DEST = "aeroporto_destino"
DEP_TIME = "hora_da_partida"
DELAY = "atraso_na_partida"
AIR_TIME = "tempo_de_voo"
DISTANCE = "distancia"

CARRIER_NAME = "nome_operadora"
OPERATOR = "operadora_do_voo"

AIRPORT_NAME = "nome_do_aeroporto"
CITY = "nome_da_cidade"
COUNTRY = "pais"
AIRPORT = "codigo_aeroporto"

YEAR = "ano"
MONTH = "mes"
FILE_YEAR = "file_year"

ROUTE = (ORIGIN, DEST)
FLIGHT_KEY = (DATE, CARRIER, FLIGHT_NUMBER, ORIGIN, DEST)
FLIGHT_VALUES = (DEP_TIME, DELAY, AIR_TIME, DISTANCE)
FLIGHT_COLUMNS = FLIGHT_KEY + FLIGHT_VALUES
AIRPORT_COLUMNS = (AIRPORT_NAME, CITY, COUNTRY, AIRPORT)
YEAR_MONTH = (YEAR, MONTH)

FLIGHT_SCHEMA = (
    f"{DATE} date, {CARRIER} string, {FLIGHT_NUMBER} int, {ORIGIN} string, {DEST} string,"
    f" {DEP_TIME} string, {DELAY} int, {AIR_TIME} int, {DISTANCE} int"
)
