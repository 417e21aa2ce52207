"""Render work order documents as XSL-FO for printing with any FO processor.

Each section starts on a new page. Every page has a running header with the order and section, and a
footer with the print time and page number. Tables repeat their header row after a page break.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewheel.functions.markup import to_string_array, xml_element, escape_xml_text
from tidewheel.functions.records import default_label
from tidewheel.plans.orders.documents import (
    HEADER_FIELDS,
    SECTIONS,
    XML_DECLARATION,
    OrderTables,
    build_document_path,
    extract_documents,
    write_sections,
)
from tidewheel.session import scratch_scope
from tidewheel.sinks.files import write_manifest

DOCUMENT_START = (
    '<fo:root xmlns:fo="http://www.w3.org/1999/XSL/Format" font-family="sans-serif" font-size="9pt">'
    "<fo:layout-master-set>"
    '<fo:simple-page-master master-name="sheet" page-width="297mm" page-height="210mm" margin="12mm">'
    '<fo:region-body margin-top="14mm" margin-bottom="10mm"/>'
    '<fo:region-before extent="12mm"/><fo:region-after extent="6mm"/>'
    "</fo:simple-page-master></fo:layout-master-set>\n"
)
CELL_TAG = 'fo:table-cell border-bottom="0.5pt solid gray" padding="2pt"'
# An FO table needs at least one row, so every table ends with this closing row, even when its section is empty.
TABLE_END = (
    '<fo:table-row><fo:table-cell><fo:block font-style="italic">End of section</fo:block></fo:table-cell>'
    "</fo:table-row></fo:table-body></fo:table></fo:flow></fo:page-sequence>\n"
)

# Maps column headings to entry fields for each section's table.
SECTION_TABLE_COLUMNS = {
    "order_texts": {"Type": "planned.code", "Instruction": "planned.note_text"},
    "operation_texts": {
        "Oper No": "planned.oper_no",
        "Step No": "planned.step_no",
        "Title": "planned.title",
        "Instruction": "detail.note_text",
    },
    "tools": {
        "Tool No": "planned.code",
        "Title": "planned.title",
        "Qty": "planned.qty",
        "Assigned": "detail.code",
        "Status": "detail.status",
    },
    "buyoffs": {
        "Type": "planned.code",
        "Cert": "planned.title",
        "Status": "detail.status",
        "By": "detail.updt_userid",
        "At": "detail.time_stamp",
    },
    "measurements": {
        "Title": "planned.title",
        "UOM": "planned.code",
        "Lower Limit": "planned.lower_limit",
        "Upper Limit": "planned.upper_limit",
        "Value": "detail.dc_value",
    },
}


def publish_print_layouts(
    tables: OrderTables, target: str, printed_at: datetime
) -> DataFrame:
    """Write one ``.fo`` file per measured order number and a JSON manifest, and return the manifest."""
    cover_fields = {default_label(name): name for name in HEADER_FIELDS}
    cover_fields |= {
        "Oper No": "first_operation.oper_no",
        "Oper Title": "first_operation.title",
    }
    cover_rows = F.zip_with(
        F.lit(list(cover_fields)),
        to_string_array(cover_fields.values()),
        lambda label, value: _row(F.array(label, value)),
    )
    table_starts = [
        _render_table_start(
            default_label(name), list(SECTION_TABLE_COLUMNS[name]), printed_at
        )
        for name in SECTIONS
    ]
    cover_page = F.concat_ws(
        "", _render_table_start("Header", ["Field", "Value"], printed_at), cover_rows
    )
    delimiters = [
        F.concat(
            F.lit(XML_DECLARATION + DOCUMENT_START),
            cover_page,
            F.lit(TABLE_END),
            table_starts[0],
        ),
        *[F.concat(F.lit(TABLE_END), table_start) for table_start in table_starts[1:]],
        F.lit(f"{TABLE_END}</fo:root>\n"),
    ]
    cells = [
        F.when(
            F.col("section_no") == section_no,
            to_string_array(SECTION_TABLE_COLUMNS[name].values()),
        )
        for section_no, name in enumerate(SECTIONS)
    ]
    with scratch_scope(tables.orders.sparkSession):
        data = extract_documents(tables)
        write_sections(
            data,
            target,
            build_document_path("fo"),
            delimiters,
            _row(F.coalesce(*cells)),
        )
        return write_manifest(
            data.counts().withColumn("file_path", build_document_path("fo")), target
        )


def _render_table_start(
    title: str, headings: list[str], printed_at: datetime
) -> Column:
    """Render the opening markup for a page sequence and its table, including the running header and footer."""
    order_label = escape_xml_text(
        F.concat_ws(" | ", "order_no", "plan_title", "part_no")
    )
    heading_cells = "".join(
        f"<{CELL_TAG}><fo:block>{heading}</fo:block></fo:table-cell>"
        for heading in headings
    )
    return F.concat(
        F.lit(
            '<fo:page-sequence master-reference="sheet"><fo:static-content flow-name="xsl-region-before">'
            '<fo:block font-size="12pt" font-weight="bold">Work order '
        ),
        order_label,
        F.lit(
            f"</fo:block><fo:block>{title}</fo:block></fo:static-content>"
            '<fo:static-content flow-name="xsl-region-after"><fo:block text-align="end">'
            f"Printed {printed_at:%Y-%m-%d %H:%M:%S}, page <fo:page-number/></fo:block></fo:static-content>"
            '<fo:flow flow-name="xsl-region-body"><fo:table table-layout="fixed" width="100%">'
            f'<fo:table-header font-weight="bold"><fo:table-row>{heading_cells}</fo:table-row></fo:table-header>'
            "<fo:table-body>"
        ),
    )


def _row(cell_values: Column) -> Column:
    def render_cell(text: Column) -> Column:
        return xml_element(
            CELL_TAG,
            xml_element(
                'fo:block linefeed-treatment="preserve"', escape_xml_text(text)
            ),
        )

    return xml_element("fo:table-row", F.transform(cell_values, render_cell))
