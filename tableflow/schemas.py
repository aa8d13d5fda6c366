"""Declared record types of the inputs, as DDL strings.

Consumers declare the fields they read; undeclared payload fields are dropped
when a message is decoded.
"""

# Spark's message-log (Kafka source) envelope.
LOG_ENVELOPE = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)

INVOICE_ADDRESS = (
    "struct<AddressLine:string,City:string,State:string,PinCode:string,ContactNumber:string>"
)
INVOICE_ITEM = "struct<ItemCode:string,ItemDescription:string,ItemPrice:double,ItemQty:int,TotalValue:double>"

# Point-of-sale invoice payload.
INVOICE = (
    "InvoiceNumber string, CreatedTime bigint, StoreID string, PosID string, CashierID string, "
    "CustomerType string, CustomerCardNo string, TotalAmount double, NumberOfItems int, "
    "PaymentMethod string, CGST double, SGST double, CESS double, DeliveryType string, "
    f"DeliveryAddress {INVOICE_ADDRESS}, InvoiceLineItems array<{INVOICE_ITEM}>"
)

TRADE = "CreatedTime string, Type string, Amount int, BrokerCode string"
SENSOR_READING = "CreatedTime string, Reading double"
IMPRESSION = "ImpressionID string, CreatedTime string, Campaigner string"
CLICK = "ImpressionID string, CreatedTime string"
LOGIN = "login_id string, created_time string"

USER_ACCOUNT = "login_id string, user_name string, last_login timestamp"

RETAIL_LINE = (
    "InvoiceNo string, StockCode string, Description string, Quantity int, InvoiceDate string, "
    "UnitPrice double, CustomerID double, Country string"
)
RETAIL_COLUMNS = [
    "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country",
]

FLIGHT = "DEST_COUNTRY_NAME string, ORIGIN_COUNTRY_NAME string, count bigint, year int"
# The flight record type that rows are bound to: every field required.
FLIGHT_RECORD = "DEST_COUNTRY_NAME string NOT NULL, ORIGIN_COUNTRY_NAME string NOT NULL, count bigint NOT NULL"

APP_USER = "userId bigint, userName string"
USER_ACTIVITY = "userId bigint, activityTypeId int, timestampEpochSec bigint"

# Flattened invoice line item: the header fields, three address fields and the item.
FLAT_ITEM_COLUMNS = [
    "InvoiceNumber", "CreatedTime", "StoreID", "PosID", "CustomerType", "CustomerCardNo",
    "PaymentMethod", "DeliveryType", "City", "State", "PinCode",
    "ItemCode", "ItemDescription", "ItemPrice", "ItemQty", "TotalValue",
]

# Avro record schema of exported invoice items: fifteen nullable fields, the
# sixth holding the customer card number.
INVOICE_ITEM_AVRO = """{
  "type": "record",
  "name": "InvoiceItem",
  "namespace": "tableflow.records",
  "fields": [
    {"name": "InvoiceNumber", "type": ["string", "null"]},
    {"name": "CreatedTime", "type": ["long", "null"]},
    {"name": "StoreID", "type": ["string", "null"]},
    {"name": "PosID", "type": ["string", "null"]},
    {"name": "CustomerType", "type": ["string", "null"]},
    {"name": "CustomerCardNo", "type": ["string", "null"]},
    {"name": "DeliveryType", "type": ["string", "null"]},
    {"name": "City", "type": ["string", "null"]},
    {"name": "State", "type": ["string", "null"]},
    {"name": "PinCode", "type": ["string", "null"]},
    {"name": "ItemCode", "type": ["string", "null"]},
    {"name": "ItemDescription", "type": ["string", "null"]},
    {"name": "ItemPrice", "type": ["double", "null"]},
    {"name": "ItemQty", "type": ["int", "null"]},
    {"name": "TotalValue", "type": ["double", "null"]}
  ]
}"""
AVRO_ITEM_COLUMNS = [c for c in FLAT_ITEM_COLUMNS if c != "PaymentMethod"]

# Avro record of a keyed item message: the message key and the item record.
INVOICE_ITEM_MESSAGE_AVRO = (
    '{"type": "record", "name": "InvoiceItemMessage", "namespace": "tableflow.records", "fields": ['
    '{"name": "key", "type": ["string", "null"]}, '
    '{"name": "value", "type": ' + INVOICE_ITEM_AVRO + '}]}'
)
AVRO_ITEM_FIELDS = (
    "InvoiceNumber string, CreatedTime bigint, StoreID string, PosID string, CustomerType string, "
    "CustomerCardNo string, DeliveryType string, City string, State string, PinCode string, ItemCode string, "
    "ItemDescription string, ItemPrice double, ItemQty int, TotalValue double"
)
AVRO_ITEM_MESSAGE = (
    "key string, value struct<InvoiceNumber:string, CreatedTime:bigint, StoreID:string, PosID:string, "
    "CustomerType:string, CustomerCardNo:string, DeliveryType:string, City:string, State:string, PinCode:string, "
    "ItemCode:string, ItemDescription:string, ItemPrice:double, ItemQty:int, TotalValue:double>"
)
FLAT_ITEM = (
    "InvoiceNumber string, CreatedTime bigint, StoreID string, PosID string, CustomerType string, "
    "CustomerCardNo string, PaymentMethod string, DeliveryType string, City string, State string, PinCode string, "
    "ItemCode string, ItemDescription string, ItemPrice double, ItemQty int, TotalValue double"
)
