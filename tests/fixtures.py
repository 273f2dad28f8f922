"""Small hand-made inputs with known answers. All rows are invented."""

import csv

# A price file of 18 records around the reports' edge cases: pooled station
# names, an excluded DIESEL S10 row, a loosely written state, missing and
# unreadable prices, namesake cities in two states, a null district and a
# truncated record.
PRICE_CSV = """c0;Estado - Sigla;Municipio;Revenda;c4;c5;c6;c7;Bairro;c9;Produto;c11;Valor de Venda;Bandeira
1;SP;SAO PAULO;POSTO A;;;;;CENTRO;;GASOLINA;;6,00;ALFA
2;SP;SAO PAULO;POSTO A;;;;;CENTRO;;ETANOL;;4,00;ALFA
3;SP;CAMPINAS;POSTO A;;;;;CENTRO;;DIESEL;;5,75;BETA
4;SP;CAMPINAS;POSTO B;;;;;CAMBUI;;DIESEL;;R$ 6,25;BETA
5;SP;SANTOS;"POSTO C; LTDA";;;;;GONZAGA;;GASOLINA;;7,00;GAMA
6;SP;SANTOS;POSTO D;;;;;GONZAGA;;DIESEL S10;;8,00;GAMA
7;SP;SANTOS;POSTO D;;;;;GONZAGA;;ETANOL;;3,00;GAMA
8; sp ;SANTOS;POSTO E;;;;;GONZAGA;;diesel s50;;4,625;GAMA
9;SP;ITU;POSTO F;;;;;CENTRO;;DIESEL;;;DELTA
10;SP;ITU;POSTO F;;;;;CENTRO;;DIESEL;;1.234,56;DELTA
11;SP;ITU;POSTO F;;;;;CENTRO;;GASOLINA ADITIVADA;;9,00;DELTA
12;PE;RECIFE;POSTO G;;;;;PINA;;DIESEL;;6,50;ALFA
13;PE;RECIFE;POSTO G;;;;;PINA;;DIESEL S10;;7,00;ALFA
14;PE;RECIFE;POSTO H;;;;;;;DIESEL S10;;6,75;BETA
15;PE;RECIFE;POSTO I;;;;;GRAÇAS;;DIESEL;;6,00;BETA
16;PI;BOM JESUS;POSTO J;;;;;CENTRO;;DIESEL;;7,50;ALFA
17;RS;BOM JESUS;POSTO K;;;;;CENTRO;;DIESEL;;3,50;ALFA
18;SP;TRUNCADA"""

POSITIONS = {"state": 1, "city": 2, "station": 3, "district": 8, "product": 10, "price_raw": 12, "brand": 13}
QUOTE_COLUMNS = ["state", "city", "station", "station_tax_id", "district", "product", "collected_on",
                 "price_raw", "brand", "source_file"]


def price_lines_df(spark, text=PRICE_CSV, file_name="fixture.csv"):
    rows = [(file_name, i, line) for i, line in enumerate(text.split("\n"), start=1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def quotes_df(spark, text=PRICE_CSV):
    """The fixture file as a named price table (empty fields are null)."""
    records = list(csv.reader(text.split("\n")[1:], delimiter=";"))
    rows = []
    for rec in records:
        if len(rec) < 14:
            continue
        named = {k: (rec[i] or None) for k, i in POSITIONS.items()}
        rows.append((named["state"], named["city"], named["station"], f"00.000.{rec[0]:>03}/0001-00",
                     named["district"], named["product"], "01/02/2023", named["price_raw"], named["brand"],
                     "fixture.csv"))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in QUOTE_COLUMNS))
