"""Fixed schemas of the delivered tables.

Reading with a declared schema avoids inference, pins the types every
report relies on and lets Spark prune columns at the scan.
"""

from pyspark.sql import types as T

_L, _I, _D, _S, _DT, _TS = (T.LongType(), T.IntegerType(), T.DoubleType(),
                            T.StringType(), T.DateType(), T.TimestampType())


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


ORDER_LINES = _struct(
    ("orderkey", _L), ("linenumber", _I), ("orderdate", _DT), ("deliverydate", _DT),
    ("customerkey", _L), ("storekey", _L), ("productkey", _L), ("quantity", _I),
    ("unitprice", _D), ("netprice", _D), ("unitcost", _D), ("currencycode", _S),
    ("exchangerate", _D), ("loaded_at", _TS),
)

SHOPPERS = _struct(
    ("customerkey", _L), ("geoareakey", _L), ("startdt", _DT), ("enddt", _DT),
    ("continent", _S), ("gender", _S), ("title", _S), ("givenname", _S),
    ("middleinitial", _S), ("surname", _S), ("streetaddress", _S), ("city", _S),
    ("state", _S), ("statefull", _S), ("zipcode", _S), ("country", _S),
    ("countryfull", _S), ("birthday", _DT), ("age", _I), ("occupation", _S),
    ("company", _S), ("vehicle", _S), ("latitude", _D), ("longitude", _D),
)

PRODUCTS = _struct(
    ("productkey", _L), ("productcode", _L), ("productname", _S), ("manufacturer", _S),
    ("brand", _S), ("color", _S), ("weightunit", _S), ("weight", _D), ("cost", _D),
    ("price", _D), ("categorykey", _L), ("categoryname", _S), ("subcategorykey", _L),
    ("subcategoryname", _S),
)

STORES = _struct(
    ("storekey", _L), ("storecode", _L), ("geoareakey", _L), ("countrycode", _S),
    ("countryname", _S), ("state", _S), ("opendate", _DT), ("closedate", _DT),
    ("description", _S), ("squaremeters", _D), ("status", _S),
)

CALENDAR_DAYS = _struct(
    ("calendar_date", _DT), ("datekey", _L), ("year", _I), ("yearquarter", _S),
    ("yearquarternumber", _I), ("quarter", _S), ("yearmonth", _S), ("yearmonthshort", _S),
    ("yearmonthnumber", _I), ("month", _S), ("monthshort", _S), ("monthnumber", _I),
    ("dayofweek", _S), ("dayofweekshort", _S), ("dayofweeknumber", _I), ("workingday", _I),
    ("workingdaynumber", _I),
)

FX_RATES = _struct(
    ("rate_date", _DT), ("fromcurrency", _S), ("tocurrency", _S), ("exchange_rate", _D),
)

SCHEMAS = {
    "order_lines": ORDER_LINES,
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "stores": STORES,
    "calendar_days": CALENDAR_DAYS,
    "fx_rates": FX_RATES,
}

# Natural keys of each table.
KEYS = {
    "order_lines": ("orderkey", "linenumber"),
    "shoppers": ("customerkey",),
    "products": ("productkey",),
    "stores": ("storekey",),
    "calendar_days": ("calendar_date",),
    "fx_rates": ("rate_date", "fromcurrency", "tocurrency"),
}

LINE_KEY = KEYS["order_lines"]
LINE_COLUMNS = tuple(ORDER_LINES.fieldNames())
