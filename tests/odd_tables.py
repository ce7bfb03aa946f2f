"""Small test tables in which nearly every row is an edge case. All names, locations and malformed text are synthetic."""

from tests.support import customer, lines, order, product, make_staged_row
from tillmart.sources.csv_exports import HEADER_NAMES

NO_BREAK_SPACE = " "

CUSTOMERS = [
    customer(
        1,
        customer_name="Ana Lima",
        segment="Home",
        region="North",
        state="A",
        city="Lee",
        postal_code="007",
    ),
    customer(
        2,
        customer_name="ANA\tLIMA",
        segment="Home",
        region="South",
        state="A",
        city="Ley",
        postal_code="007",
    ),
    customer(
        3,
        customer_id="c-2",
        segment="home",
        region="South",
        state="B",
        city="Lee",
        country="X",
    ),
    customer(5),
    customer(
        6,
        customer_id="",
        customer_name=" ",
        postal_code="007",
        segment="Trade",
        state="B",
        country="Y",
    ),
    customer(
        7,
        customer_id="--",
        customer_name="\t",
        postal_code="007",
        city="Lee",
        region=" North",
    ),
    customer(8, customer_name="Éva", postal_code="1"),
    customer(9, customer_name="éva", postal_code="1"),
]

PRODUCTS = [
    product(1, product_name="Lamp", category="Light", sub_category="Lamps"),
    product(2, product_name="Lamp", category="Tools", sub_category="Lamps"),
    product(3, category="Tools", sub_category="Saws"),
    product(4),
    product(5, category="Refunds", sub_category="Refunds"),
    product(6, product_id="A-unsold", category="Light"),
    product(7, product_id="", category="Zero", sub_category="Zero"),
]

ORDERS = [
    order(
        1,
        1,
        "2021-12-31",
        ship_date="2021-12-20",
        ship_mode=" Air ",
        created_at="2022-01-01 01:00",
    ),
    order(
        2,
        1,
        "2022-01-01",
        ship_date="2022-01-01",
        ship_mode="Air",
        created_at="2022-02-01 01:00",
    ),
    order(3, 1, "2022-01-01", ship_date="2022-01-05", ship_mode="air"),
    order(4, 2, "2022-03-06", ship_mode="  ", created_at="2023-04-30 23:59:59.999999"),
    order(
        5,
        3,
        "2022-03-31",
        ship_date="2022-04-09",
        ship_mode="Air\t",
        created_at="2023-05-01 00:00",
    ),
    order(6, 5, "2023-01-15", ship_date="2023-01-17", ship_mode="Air"),
    order(
        7,
        6,
        "2023-03-01",
        ship_date="2023-06-01",
        ship_mode="Sea",
        created_at="2023-05-01 09:00",
    ),
    order(8, 10, "2023-04-01", ship_date="2023-04-03", ship_mode="Cart"),
    order(9, 2, "2023-02-01", order_id=" O9", ship_date="2023-02-08", ship_mode="Air"),
    order(10, 2, "2023-02-02", order_id=""),
]

LINES = lines(
    *((1, 1, "10"), (1, 2, "10"), (1, 4, "5")),
    *((2, 1, "2.50", 4), (2, 1, "2.50", 4), (2, 2, "20"), (2, 8, "99")),
    *((3, 5, "-30"), (3, 1, "1"), (3, 2, "1")),
    *((4, 7, "5"), (4, 7, "5", -1), (4, 3, "7.01", 0)),
    *(
        (5, 3, "0.01"),
        (6, 4, "12.34"),
        (6, 1, "0"),
        (7, 1, "999999999999.99"),
        (7, 2, "999999999999.99"),
    ),
    *((8, 1, "50"), (8, 8, "60"), (11, 1, "70"), (11, 2, "70"), (10, 8, "3")),
)

STAGED_ROWS = [
    make_staged_row(row_id=1, city="Zed", state="A", category="Light"),
    make_staged_row(row_id=1, city="Zed", state="A", category="Light"),
    make_staged_row(
        row_id=1, city="Zed", state="A", category="Light", load_date="2024-06-01"
    ),
    make_staged_row(
        row_id=1, city=" Zed ", state="A", category="Light ", load_date="2024-06-01"
    ),
    make_staged_row(
        row_id=2,
        city="Abe",
        state="Z",
        ship_mode=" Air",
        ship_date="2024-01-12",
        region="North",
    ),
    make_staged_row(
        row_id=3,
        customer_id=" C\t1\n",
        city="Other",
        sales=None,
        load_date="2024-04-09",
    ),
    make_staged_row(
        row_id=3,
        customer_id="C\x0b2",
        ship_date="2024-01-11",
        segment="   ",
        load_date="2024-04-10",
    ),
    make_staged_row(
        order_id=" N2 ",
        customer_id=f"C{NO_BREAK_SPACE}1",
        customer_name=f"{NO_BREAK_SPACE}Bo",
        region="\tEast",
    ),
    make_staged_row(
        order_id="N2\t",
        customer_id="c1",
        customer_name="￮",
        product_id="p 1",
        product_name="x" * 5000,
    ),
    make_staged_row(
        order_id="N2\t",
        customer_id="c1",
        customer_name="\U0001f600",
        product_id="p1",
        ship_mode="",
    ),
    make_staged_row(
        order_id="  ", customer_id="  ", product_id=" ", region="West", sales="-4.50"
    ),
    make_staged_row(order_id=None, customer_id="", product_id="P9", region="East"),
    make_staged_row(order_id="N3", order_date=None),
    make_staged_row(order_id="N3", customer_id=None, product_id=None),
    make_staged_row(order_id="N4", order_date=None, sales="1"),
    make_staged_row(
        order_id="N4", customer_id="C20", sales="2", load_date="2024-04-09"
    ),
    make_staged_row(
        order_id="N4", customer_id="C19", sales="4", load_date="2024-06-01"
    ),
    make_staged_row(order_id="N5", product_id=None),
    make_staged_row(
        row_id=7,
        order_id=" O1",
        order_date="2021-12-31",
        ship_date="2021-12-20",
        ship_mode="Air",
    ),
    make_staged_row(
        row_id=8, order_id="O2", order_date=None, product_id="P77", product_name="New"
    ),
    make_staged_row(
        row_id=8,
        order_id="O2",
        order_date=None,
        product_id="P77",
        product_name="New",
        load_date="2024-06-01",
    ),
    make_staged_row(
        order_id="O8",
        customer_id="C5",
        order_date="2023-04-01",
        product_id="P4",
        category="Filled",
    ),
    make_staged_row(order_id="O9", customer_id=None, product_id="P3"),
    {"load_date": "2024-07-01"},
    {"load_date": "2024-07-01"},
]

DELETIONS = [
    {"order_id": order_id}
    for order_id in (" O7 ", "O7", "o2", "O3\t", "O8", "O9", "missing", None)
]

_HEADER = ",".join(HEADER_NAMES.values())
_SHORT_HEADER = "Sales,Ship Date,Order Date,Row ID,Order ID,Customer ID,Product ID"

EXPORTS = {
    "plain.csv": [
        _HEADER,
        '1,O1,1/2/2025,01/13/2025,Air,C1,Ana,Home,X,Lee,A,007,North,P1,Light,Lamps,"Big ""19"" lamp, red",957.5775',
        "",
        '2, O1 , 1/2/2025 ,2/30/2025,,C 1,"",NA,"N/A", NA,n/A,,South,P2,Tools,Saws,L\\R\\,-0.005',
        "#N/A,O2,13/1/2025,2025-01-03,Air,C2",
        "#N/A,O2,13/1/2025,2025-01-03,Air,C2",
    ],
    "re ordered+50%.csv": [
        "",
        _SHORT_HEADER,
        " 1.005 ,,2/29/2024,+3,O3,C1,P1",
        "1.2e2,1/1/25,3/4/2025,-9223372036854775808,O4,C3,P1",
        "999999999999.994,pending,  ,nan,O4,C3,P3",
        ".5",
        ",",
    ],
    "day_first.csv": [
        '"Order Date","Ship Date"',
        '"31/1/2025","2/2/2025"',
        '"30/1/2025","1/30/2025"',
    ],
    "header_only.csv": [_HEADER],
    "blank.csv": ["", ""],
    "unknown_name.csv": ["Order Date,Ship Date,Amount", "1/1/2025,1/1/2025,5"],
    "repeated_name.csv": ["Order Date,Ship Date,City,City", "1/1/2025,1/1/2025,a,b"],
    "repeated_date.csv": [
        "Order Date,Ship Date,Ship Date",
        "1/1/2025,1/1/2025,1/1/2025",
    ],
    "no_ship_date.csv": ["Order Date,Sales", "1/1/2025,5"],
    "wide_header.csv": [
        "x," * 20 + "Order Date,Ship Date",
        "," * 20 + "1/20/2025,1/21/2025",
    ],
    "empty_surplus.csv": [
        _SHORT_HEADER,
        "abc,,,x,O5,C1,P1",
        '1,,,1,"O,5",C1,P1',
        "1,,,1,O5,C1,P1,",
    ],
    "large_row_id.csv": [
        _SHORT_HEADER,
        "1.2.3,,,1",
        "1,,,9223372036854775808",
        "1,,,1.0",
    ],
    "large_sales.csv": [
        _SHORT_HEADER,
        "1",
        "999999999999.995",
        "Infinity",
        "1d",
        "\t1",
    ],
}

TABLES = {
    "cliente": CUSTOMERS,
    "produto": PRODUCTS,
    "pedido": ORDERS,
    "pedido_item": LINES,
    "sales_raw": STAGED_ROWS,
    "order_deletions": DELETIONS,
    "export_lines": [
        {"file_name": file_name, "line_no": 3 * index + 2, "line_text": line}
        for file_name, csv_lines in EXPORTS.items()
        for index, line in reversed(list(enumerate(csv_lines)))
    ],
}
