"""Source row factories for tests. All people, addresses, products and orders are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.schemas import SCHEMAS

AMOUNT_COLUMNS = ("sales", "discount", "profit")


def line(row_id: int, **changes) -> dict:
    """Build an order line that passes all data tests. Dates and amounts may be given as strings."""
    row = {
        "row_id": row_id,
        "order_id": f"O{row_id}",
        "order_date": "2020-03-01",
        "customer_id": "C1",
        "segment": "Consumer",
        "region_code": "R1",
        "product_code": "P1",
        "quantity": 1,
        "sales": "10.00",
        "discount": "0.00",
        "profit": "1.00",
        **changes,
    }
    if isinstance(row["order_date"], str):
        row["order_date"] = date.fromisoformat(row["order_date"])
    return row | {
        name: Decimal(row[name]) for name in AMOUNT_COLUMNS if row[name] is not None
    }


def make_feed_row(row_id: int, batch_no: int, hour: int = 0, **changes) -> dict:
    """Build a feed row extracted ``hour`` hours after the start of its batch."""
    extracted_at = datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(
        days=30 * batch_no, hours=hour
    )
    return {
        **line(row_id, **changes),
        "batch_no": batch_no,
        "extracted_at": extracted_at,
    }


def make_customer(customer_id: str, **changes) -> dict:
    name_fields = {"first_name": f"First{customer_id}", "last_name": "Last"}
    return {
        "customer_id": customer_id,
        **name_fields,
        "annual_income": 50_000,
        **changes,
    }


def make_product(code: str, **overrides) -> dict:
    category_fields = {"category": "Garden", "subcategory": "Pots"}
    return {
        "product_code": code,
        "product": f"Item {code}",
        **category_fields,
        **overrides,
    }


def make_region(code: str, **overrides) -> dict:
    location_fields = {
        "city": "Town",
        "country": "Land",
        "region": "Coast",
        "market": "North",
    }
    return {"region_code": code, **location_fields, **overrides}


def create_table_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), SCHEMAS[table])


def create_sales_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_table_df(spark, "ecom_sales", list(rows))


def write_sources(source_dir: Path, **tables: list[dict]) -> str:
    """Write Parquet extracts. Omitted tables get valid rows matching ``line``, or are empty."""
    defaults = {
        "ecom_customer": [make_customer("C1"), make_customer("C2")],
        "ecom_product": [make_product("P1"), make_product("P2")],
        "ecom_region": [make_region("R1"), make_region("R2")],
    }
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        rows = tables.get(name, defaults.get(name, []))
        pq.write_table(_to_arrow_table(name, rows), source_dir / f"{name}.parquet")
    return str(source_dir)


def write_inbox_file(inbox: Path, table: str, *rows: dict) -> None:
    """Write the rows to a new Parquet file in the inbox directory."""
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, list(rows)),
        inbox / f"{len(list(inbox.iterdir()))}.parquet",
    )


def generate_dirty_tables(seed: int, lines: int = 400) -> dict[str, list[dict]]:
    """Generate tables with valid primary keys and deliberately dirty data everywhere else."""
    choice = random.Random(seed).choice
    customer_ids = [
        "C1",
        "C2",
        "c2",
        "C3 ",
        "",
        "É",
        "\U0001f600",
        "～",
        *(f"K{i}" for i in range(40)),
    ]
    product_codes = ["P1", "PP1", "PP2", "P3", "p4", "P5 ", "P", "", "Ä1", "P6", "P7"]
    region_codes = ["R1", "RR1", "RR2", "R3", "R4"]
    order_ids = [
        None,
        "",
        "o1",
        "O1 ",
        'a,"b"\nc',
        *(f"O{i}" for i in range(lines // 4)),
    ]
    sales_product_codes = [
        None,
        "PPP1",
        "PPP",
        "P2",
        "P4",
        "P5",
        "ä1",
        "P3P",
        *product_codes[:-1],
    ]
    discounts = [None, "0.00", "0.10", "0.50", "1.00", "1.01", "-0.10", "-99999999.99"]
    emails = [
        None,
        "",
        " ",
        " U1@EXAMPLE.TEST",
        *(f"u{i}@example.test" for i in range(30)),
    ]
    product_names = [None, "", 'Pot, 12"\\\n']

    def make_random_line_fields() -> dict:
        return {
            "order_id": choice(order_ids),
            "order_date": choice(
                [
                    None,
                    "2017-12-31",
                    "2018-01-01",
                    "2020-02-29",
                    "2020-03-30",
                    "2021-03-01",
                ]
                + ["2021-12-31", "2022-12-31", "2023-01-01", "2023-12-31", "2024-01-01"]
            ),
            "customer_id": choice(
                [None, "C3", "é", "nobody", *["C1"] * 20, *customer_ids[:-5]]
            ),
            "segment": choice([None, "", "Consumer", "consumer", "Corporate"]),
            "region_code": choice(
                [None, "", "RRR1", "rr1", " RR3", "r3 ", "R2", "R9", *region_codes]
            ),
            "product_code": choice(sales_product_codes),
            "quantity": choice([None, 0, -2, 1, 2, 3, 8, 2**31 - 1]),
            "sales": choice(
                [None, "0.00", "-0.05", "2.05", "100.05", "-10.00", "99999999.99"]
            ),
            "discount": choice(discounts),
            "profit": choice(
                [None, "0.00", "2.05", "-2.05", "0.10", "-5.00", "150.00"]
            ),
        }

    def make_random_customer(customer_id: str) -> dict:
        return make_customer(
            customer_id,
            first_name=choice(
                [None, "", " ", "Ann", " ANN", "Ann Marie", "Zoë", "Zoë", "ZOË"]
            ),
            last_name=choice([None, "Lee", "lee ", "Marie Lee", "O'Hara"]),
            birth_date=choice(
                [None, date(1900, 1, 1), date(2000, 12, 31), date(2028, 5, 5)]
            ),
            gender=choice([None, "F", "f", "M"]),
            email_address=choice(emails),
            annual_income=choice([None, 0, 52_000, 2**31 - 1]),
            education_level=choice([None, "", "School"]),
        )

    row_ids = [-(2**63), 2**63 - 1, *range(-6, 3 * lines, 3)][:lines]
    snapshot = [line(row_id, **make_random_line_fields()) for row_id in row_ids]
    versions = {
        (choice(range(-6, 4 * lines, 6)), choice([2, 7]), choice([0, 23, 24]))
        for _ in row_ids
    }
    feed = [
        make_feed_row(*version, **make_random_line_fields())
        for version in sorted(versions)
    ]
    feed += feed[::7] + [
        make_feed_row(batch_no=7, hour=50, **row) for row in snapshot[:5]
    ]
    customers = [make_random_customer(customer_id) for customer_id in customer_ids]
    return {
        "ecom_sales": snapshot,
        "ecom_sales_feed": feed,
        "ecom_customer": customers,
        "ecom_customer_next": [
            *customers[12:],
            *map(make_random_customer, [*customer_ids[2:12], "nobody"]),
        ],
        "ecom_product": [
            make_product(
                code,
                product=choice(product_names),
                category=choice([None, "", "A", "a"]),
            )
            for code in product_codes
        ],
        "ecom_region": [
            make_region(
                code,
                market=choice([None, "North", "South"]),
                country=choice([None, "Île", "Land"]),
            )
            for code in region_codes
        ],
    }


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table]))
