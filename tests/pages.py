"""Builders of small detail pages for tests. All names, addresses and amounts are made up."""

from __future__ import annotations

PI_ROWS = [
    ["<b>Parcel Number</b> 01-00.0-100-000", "<b>Site Address</b> 12 MAIN ST", "<b>Mailing Address</b> 9 ELM RD"],
    ["<b>Lot Size</b> 1,000 SQFT", "<b>Subdivision</b> DECOY ADDN", "<b>Legal Description</b> LOT 1"],
    ["<b>Sale Status</b> Not Sold", "<b>Use Description</b> Decoy", "<b>Exemptions</b> None"],
    ["<b>Property Class</b> 0040 - Residential-Improved", "<b>Mortgage Co</b> N/A", "<b>Tax Status</b> Taxable"],
    ["<b>Net Taxable Value</b> 157,759", "<b>Tax Rate</b> 6.9000", "<b>Total Tax</b> $10,885.37"],
    ["<b>Township</b> ALDER RIDGE", "<b>Acres</b> 0.02", "<b>Zoning</b> R-2"],
]


def table(rows, header=None, thead=True):
    out = ["<table class='t'>"]
    if header is not None:
        cells = "".join(f"<th>{h}</th>" for h in header)
        out.append(f"<thead><tr>{cells}</tr></thead>" if thead else f"<tr>{cells}</tr>")
    out.append("<tbody>")
    for r in rows:
        out.append("<tr>" + "".join(c if c.startswith("<td") else f"<td>{c}</td>" for c in r) + "</tr>")
    out.append("</tbody></table>")
    return "".join(out)


def panel(title, body, cls="panel panel-info"):
    return (
        f'<div class="{cls}"><div class="panel-heading"><h3 class="panel-title">{title}</h3></div>'
        f'<div class="panel-body">{body}</div></div>'
    )


def assessments(homesite="42,596", dwelling_header="Dwelling", total="105,683"):
    return panel(
        "Assessments",
        table(
            [["Department of Revenue", homesite, "63,087", "0", total], ["Board of Review", "1", "2", "3", "6"]],
            header=["", "Homesite", dwelling_header, "Farm Land", "Total"],
        ),
    )


def billing(n_rows=8, billed="$7,062.84", unpaid="$0.00"):
    rows = [
        ["Tax", "$1.00", "$1.00", "$2.00"],
        ["Drainage", "$0.00", "$0.00", "$0.00"],
        ["Penalty", "$0.00", "$0.00", "$0.00"],
        ["Cost/Fees", "$0.00", "$0.00", "$0.00"],
        ["Total Billed", "$3.00", "$3.00", billed],
        ["Amount Paid", "$9.00", "$9.00", "$9.99"],
        ["Total Unpaid", "$0.00", "$0.00", unpaid],
        ["Due Date", "06/13/2022", "09/12/2022", ""],
    ][:n_rows]
    return panel("Billing", table(rows, header=["", "1st Installment", "2nd Installment", "Totals"]))


def owners(name="DOE, JANE &amp; ROE, RICHARD", address="9 ELM RD"):
    return panel("Parcel Owner Information", table([[name, address]], header=["Name", "Address"]))


def property_info(rows=None):
    return panel("Property Information", table(rows if rows is not None else PI_ROWS))


def page(*panels, lead=True):
    head = (
        "<!DOCTYPE html><html><head><script>var x = '<div class=\"panel panel-info\">';</script></head>"
        "<body><nav><ul><li><a href='/'>Search</a><li>Help</ul></nav><div class='container'>"
    )
    if lead:
        head += "<p class='lead'>Tax Year 2022<br>"
    return head + "\n".join(panels) + "</div></body></html>"


def full_page(**overrides):
    parts = {
        "pi": property_info(),
        "assess": assessments(),
        "billing": billing(),
        "owners": owners(),
    }
    parts.update(overrides)
    return page(*[p for p in parts.values() if p])
