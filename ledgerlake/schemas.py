"""Schemas, column lists and the fixed literals of the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 columns of a feed file, in file order.
FEED_COLUMNS = [
    "trans_id", "trans_date", "card_num", "account_num", "valid_to", "client",
    "last_name", "first_name", "patronymic", "date_of_birth", "passport_num",
    "passport_valid_to", "phone", "oper_type", "amt", "oper_result",
    "terminal", "terminal_type", "terminal_city", "terminal_address",
]

AMOUNT_TYPE = T.DecimalType(18, 2)
SUM_TYPE = T.DecimalType(28, 2)

FEED_SCHEMA = T.StructType([
    T.StructField("trans_id", T.StringType()),
    T.StructField("trans_date", T.TimestampNTZType()),
    T.StructField("card_num", T.StringType()),
    T.StructField("account_num", T.StringType()),
    T.StructField("valid_to", T.DateType()),
    T.StructField("client", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("patronymic", T.StringType()),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("passport_num", T.StringType()),
    T.StructField("passport_valid_to", T.DateType()),
    T.StructField("phone", T.StringType()),
    T.StructField("oper_type", T.StringType()),
    T.StructField("amt", AMOUNT_TYPE),
    T.StructField("oper_result", T.StringType()),
    T.StructField("terminal", T.StringType()),
    T.StructField("terminal_type", T.StringType()),
    T.StructField("terminal_city", T.StringType()),
    T.StructField("terminal_address", T.StringType()),
])

# A staged feed row also remembers the file it came in.
STAGED_SCHEMA = T.StructType(FEED_SCHEMA.fields + [T.StructField("source_file", T.StringType())])
STAGED_COLUMNS = FEED_COLUMNS + ["source_file"]

# Operation types and results accepted by the warehouse (deposit, withdrawal, payment).
OPER_TYPES = ["Пополнение", "Снятие", "Оплата"]
PAYMENT, WITHDRAWAL, DEPOSIT = "Оплата", "Снятие", "Пополнение"
# Operation results: success and decline.
SUCCESS, DECLINE = "Успешно", "Отказ"
OPER_RESULTS = [SUCCESS, DECLINE]

# Report labels of the four fraud rules, as stored in the report table.
FRAUD_EXPIRED_PASSPORT = "Совершение операции при просроченном паспорте"
FRAUD_EXPIRED_CONTRACT = "Совершение операции при недействующем договоре"
FRAUD_MULTI_CITY = "Совершение операции в разных городах в течение 1 часа"
FRAUD_AMOUNT_PROBING = "Попытка подбора сумм"

# ASCII codes used in storage paths for the report's fraud_type partitions.
FRAUD_CODES = {
    FRAUD_EXPIRED_PASSPORT: "expired_passport",
    FRAUD_EXPIRED_CONTRACT: "expired_contract",
    FRAUD_MULTI_CITY: "multi_city",
    FRAUD_AMOUNT_PROBING: "amount_probing",
}

# What a stored transaction says besides its id, by natural keys.
FACT_COLUMNS = ["trans_date", "card_num", "oper_type", "amt", "oper_result", "terminal"]

# Columns that must be present before a row may enter the warehouse.
NOT_NULL_COLUMNS = [
    "trans_id", "trans_date", "card_num", "account_num", "valid_to", "client",
    "last_name", "first_name", "patronymic", "date_of_birth", "passport_num",
    "passport_valid_to", "terminal", "terminal_type", "terminal_city", "terminal_address",
]

# Warehouse column widths (characters) of the text columns.
MAX_LENGTHS = {
    "trans_id": 9, "card_num": 20, "account_num": 20, "client": 7,
    "last_name": 30, "first_name": 30, "patronymic": 30, "passport_num": 10,
    "phone": 15, "oper_type": 20, "oper_result": 20, "terminal": 8,
    "terminal_type": 3, "terminal_city": 30, "terminal_address": 60,
}

# Attributes tracked by each dimension.
TERMINAL_ATTRS = ["terminal_type", "terminal_city", "terminal_address"]
CLIENT_ATTRS = [
    "last_name", "first_name", "patronymic", "date_of_birth",
    "passport_num", "passport_valid_to", "phone",
]

TERMINAL_VERSION_SCHEMA = T.StructType([
    T.StructField("terminal_key", T.LongType()),
    T.StructField("terminal_id", T.StringType()),
    T.StructField("terminal_type", T.StringType()),
    T.StructField("terminal_city", T.StringType()),
    T.StructField("terminal_address", T.StringType()),
    T.StructField("start_dt", T.TimestampNTZType()),
    T.StructField("end_dt", T.TimestampNTZType()),
])

CLIENT_VERSION_SCHEMA = T.StructType([
    T.StructField("client_key", T.LongType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("patronymic", T.StringType()),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("passport_num", T.StringType()),
    T.StructField("passport_valid_to", T.DateType()),
    T.StructField("phone", T.StringType()),
    T.StructField("start_dt", T.TimestampNTZType()),
    T.StructField("end_dt", T.TimestampNTZType()),
])

REPORT_COLUMNS = ["fraud_dt", "passport", "fio", "phone", "fraud_type", "report_dt"]
