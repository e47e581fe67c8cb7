"""Declared column types of the ten warehouse tables.

Each table is read with its declared schema, so a file whose physical type
does not fit the declaration fails the read instead of silently changing a
value. Column names are lower case.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_DDL: dict[str, str] = {
    "pass_events": (
        "sk_ticket BIGINT, bookingitemid BIGINT, sk_eventtype BIGINT, sk_date DATE, "
        "sk_time STRING, value DECIMAL(18,2), flag_refunded INT, loaded_at TIMESTAMP_NTZ"
    ),
    "event_types": "sk_eventtype BIGINT, eventtype STRING, active INT, sortorder2 INT",
    "tickets": (
        "sk_ticket BIGINT, ticketid STRING, customticketid STRING, "
        "recurringpaymentfrequency STRING, created_date DATE"
    ),
    "revenue": (
        "sk_ticket BIGINT, sk_location BIGINT, sk_customer BIGINT, sk_booking BIGINT, "
        "sk_discount BIGINT, sk_bookingcreatedbyemployee BIGINT, sk_paymenttakenbyemployee BIGINT, "
        "sk_product BIGINT, bookingitemid BIGINT, recorddate TIMESTAMP_NTZ, amount DECIMAL(18,2)"
    ),
    "attendance": (
        "sk_ticket BIGINT, sk_location BIGINT, sk_purchasingcustomer BIGINT, "
        "sk_jumpercustomer BIGINT, sk_household BIGINT, sk_date_checkin DATE, "
        "checkindatetime TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ"
    ),
    "status_feed": "ticketid STRING, newstatus STRING, eventdate TIMESTAMP_NTZ",
    "products": (
        "sk_product BIGINT, productname STRING, operationssubgroup STRING, list_price DECIMAL(18,2)"
    ),
    "locations": (
        "sk_location BIGINT, locationid BIGINT, businessgroup STRING, locationname STRING, "
        "opened_date DATE"
    ),
    "bookings": "sk_booking BIGINT, bookinglocationstandardized STRING",
    "customers": "sk_customer BIGINT, customerid STRING, customer_since DATE",
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_DDL)

#: The rows of two tables with the time each reached the warehouse.
LOADS_DDL: dict[str, str] = {
    f"{table}_loads": f"{TABLE_DDL[table]}, loaded_at TIMESTAMP_NTZ" for table in ("revenue", "status_feed")
}


def schema_of(table: str) -> StructType:
    """The declared StructType of a source table."""
    return StructType.fromDDL((TABLE_DDL | LOADS_DDL)[table])


def first_column(table: str) -> str:
    """Name of a table's first declared column (readable without a session)."""
    return TABLE_DDL[table].split()[0].lower()
