"""Retail and video feed files for the loader tests. All data, including malformed content, is synthetic."""

from pathlib import Path

from tests.support.tables import (
    make_calendar,
    make_records,
    make_share_file,
    write_tables,
)

RETAIL_HEADER = (
    ",,,,DEPARTURES,,,ARRIVALS,,,TOTAL\n"
    "ITEM CODE,DESCRIPTION,BARCODE,VENDOR CODE,STOCK,QTY,VALUE,STOCK,QTY,VALUE,QTY\n"
)
MARCH_RETAIL_CSV = RETAIL_HEADER + (
    "X1,Cream,0001,V1,5,2,20.50,-,0,0,2\n"
    "X2,Soap,0002,V2,0,,,3,1,4.00,1\n"
    "X1,Cream v2,0001,V1,,1,10.25,,,,1\n"
    ",,,,5,3,30.75,3,1,4.00,4\n"
)

VIDEO_HEADER = "SEMAINE;BOUTIQUE;TITRE_OEUVRE;STUDIO;GENRE;LIBELLE_TYPE_DISTRIBUTION;QUALITE;CANAL;VOLUMES;CA_TTC\n"
WEEK_33_VIDEO_CSV = VIDEO_HEADER + (
    "202433;VL;Alpha;St1;Drame;ACHAT(EST);HD;TV;2;1 234,50\n"
    "202433;VL;;St1;Drame;ACHAT(EST);HD;TV;1;5,00\n"
    "202433;ORMIA;Beta;St2;Action;LOCATION(DTR);SD;WEB;0;0\n"
)
SOURCES = make_records(
    "source_id source_name",
    (21, "OP_VELUNE_CINE"),
    (22, "OP_ORMIAVOD"),
    (23, "OP_TWICE"),
    (24, "OP_TWICE"),
    (25, None),
)


def make_retail_file(
    file_id, content, name="20241203_shop.csv", folder="SHOP", batch_id=None
):
    return make_share_file(file_id, "retail", folder, name, content, batch_id)


def write_edge_case_retail_tables(folder: Path) -> str:
    """Write retail files covering every error case, plus warehouse tables with duplicate keys and orphaned IDs."""
    files = [
        make_retail_file(1, MARCH_RETAIL_CSV, batch_id=1),
        make_retail_file(2, RETAIL_HEADER + "X9,Oil,,,1,-,3\n,Named,,,\n", batch_id=1),
        make_retail_file(
            3, RETAIL_HEADER + "X3,Late,,,7\n", "20241204_shop.CSV", batch_id=1
        ),
        make_retail_file(4, RETAIL_HEADER + "X9,Oil,,,1,2,\n", batch_id=1),
        make_retail_file(
            5, RETAIL_HEADER + "X3,Later,,,8\n", "20241204_shop.csv", batch_id=1
        ),
        make_retail_file(6, MARCH_RETAIL_CSV, "20241213_shop.csv"),
        make_retail_file(7, MARCH_RETAIL_CSV, "20241205_two_days.csv"),
        make_retail_file(8, MARCH_RETAIL_CSV.encode("utf-16")),
        make_retail_file(9, b""),
        make_retail_file(10, MARCH_RETAIL_CSV.replace("BARCODE", "CODE")),
        make_retail_file(11, RETAIL_HEADER, "20241202_emptied.csv"),
        make_retail_file(
            12, RETAIL_HEADER + "X1,Twin,,,4,-1.00005,+0.0\n", folder="SHOP_STOCK"
        ),
        make_retail_file(
            13,
            "name\n\nitem id,ean,departures,van code,ARRIVAL,stock,qty,value, Kiosk ,ARRIVAL\n007,,,,x,,,,,2\n",
            folder="NEW",
        ),
        make_retail_file(14, MARCH_RETAIL_CSV, "20241203_shop.csv\n"),
        make_retail_file(15, RETAIL_HEADER + "X9,Oil,,,12345678901234\n"),
    ]
    return write_tables(
        folder,
        share_files=files,
        calendar_days=[
            day | {"month_id": 20241205} if day["day_id"] == 20240502 else day
            for day in make_calendar()
        ],
        retail_products=make_records(
            "product_id source_name product_code",
            (1, "SHOP", "X2"),
            (2, "SHOP", "X2"),
            (3, "SHOP", " X1"),
            (4, "NEW", "7"),
            (5, "NEW", None),
        ),
        retail_outlets=make_records(
            "outlet_id source_name outlet_code",
            (1, "SHOP", "ARRIVALS"),
            (2, "SHOP", "ARRIVALS"),
            (3, "SHOP_STOCK", None),
            (4, "OTHER", "ARRIVALS"),
        ),
        retail_facts=make_records(
            "fact_id load_id day_id outlet_id product_id sales_volume sales_value stock_volume",
            (1, 1, 20240301, 2, 2, 1, 4, None),
            (2, 1, 20240301, 1, 99, 3, None, None),
            (3, 1, 20240201, 3, 1, None, None, 9),
            (4, 1, 20240301, 4, 1, 1, 1, None),
            (5, 1, None, 1, 1, 1, 1, None),
            *(
                (100 + orphan_id, 1, 20240301, orphan_id, orphan_id, 1, 1, None)
                for orphan_id in range(5, 300)
            ),
        ),
    )


def make_video_file(file_id, content, name="20245233__vod.csv", batch_id=None):
    return make_share_file(file_id, "video", "OP", name, content, batch_id)


def write_edge_case_video_tables(folder: Path) -> str:
    """Write video files covering every error case, plus facts that do and do not meet each replacement condition."""
    files = [
        make_video_file(1, WEEK_33_VIDEO_CSV),
        make_video_file(
            2,
            "VOLUMES;;\n"
            + VIDEO_HEADER
            + "\n ; ;\n202433;STORE::ORMIA; ;;;;;;1;1\n202401;VL; ALPHAS ;;;x;;;-1;1.5\n",
        ),
        make_video_file(
            3,
            VIDEO_HEADER
            + "202433;VL;a;;;;;;x;1\n20243;VL;a;;;;;;1;1\n202433;TWICE;;;;;;;1;1\n",
            batch_id=3,
        ),
        make_video_file(4, VIDEO_HEADER + "202432;VL;Gamma;;;;;;1;1\n", batch_id=3),
        make_video_file(
            5, VIDEO_HEADER + "202433;;a;;;;;;1;1\n202433;vl;a\n", "20245233__vod.CSV"
        ),
        make_video_file(
            6, VIDEO_HEADER + "202433;VL;a;;;;;;1;1\n202454;VL;a;;;;;;1;1\n"
        ),
        make_video_file(7, VIDEO_HEADER + "202433;VL;a;;;;;;1\n"),
        make_video_file(
            8, WEEK_33_VIDEO_CSV.replace("Drame", "Comédie").encode("latin-1")
        ),
        make_video_file(9, WEEK_33_VIDEO_CSV.replace("CANAL;", "")),
        make_video_file(10, VIDEO_HEADER),
    ]
    return write_tables(
        folder,
        share_files=files,
        video_sources=SOURCES,
        video_products=make_records(
            "product_id title channel",
            (1, "Alpha", "EST"),
            (2, " alpha", "EST"),
            (3, "Bêta", "VOD"),
            (4, None, None),
        ),
        video_facts=make_records(
            "fact_id product_id source_id day_id sales_volume sales_value",
            (1, 1, 21, 20240812, 1, 1),
            (2, 4, 22, 20240812, None, None),
            (3, 1, 21, 20240813, 1, 1),
            (4, None, 21, 20240812, 1, 1),
            (5, 9, 21, 20240812, 1, 1),
            (6, 1, None, 20240812, 1, 1),
            (7, 1, 21, 20240805, 1, 1),
            (8, 1, 21, None, 1, 1),
        ),
    )
