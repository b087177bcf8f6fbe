"""A slow, plain-Python model of the page rules, built on a small DOM from ``html.parser``.

It shares nothing with the Spark column expressions and serves as the
brute-force answer for the page parsing tests.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from urllib.parse import urlsplit

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
REQUIRED = (
    "Date of fee notification",
    "Fee Rule",
    "Cumulative Toll Revenue (in Rs. Cr.)",
    "Traffic (PCU/day)",
    "Target Traffic (PCU/day)",
    "Name / Contact Details of Incharge",
)


class Node:
    def __init__(self, tag, attrs, parent=None):
        self.tag = tag
        self.attrs = dict(attrs)
        self.parent = parent
        self.children = []

    def text(self):
        out = []
        for c in self.children:
            out.append(c if isinstance(c, str) else c.text())
        return "".join(out)

    def elements(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.elements()

    def find(self, pred):
        return next((e for e in self.elements() if pred(e)), None)

    def classes(self):
        return (self.attrs.get("class") or "").split()


class Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", [])
        self.cur = self.root

    def _close_until(self, tags, stop=("table",)):
        n = self.cur
        while n is not self.root and n.tag not in stop:
            if n.tag in tags:
                self.cur = n.parent
                return
            n = n.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("td", "th"):
            self._close_until({"td", "th"})
        elif tag == "tr":
            self._close_until({"td", "th"})
            self._close_until({"tr"})
        node = Node(tag, attrs, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_endtag(self, tag):
        n = self.cur
        while n is not self.root:
            if n.tag == tag:
                self.cur = n.parent
                return
            n = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str) -> Node:
    b = Builder()
    b.feed(html)
    b.close()
    return b.root


def url_id(url: str):
    query = urlsplit(url).query
    for part in query.split("&"):
        if part.startswith("TollPlazaID="):
            v = part[len("TollPlazaID="):]
            if re.fullmatch(r"[0-9]+", v) and int(v) < 2**63:
                return int(v)
            return None
    return None


def value(text: str):
    t = text.strip()
    if t in ("", "NA", "N/A"):
        return None
    if re.fullmatch(r"[0-9,]*[0-9][0-9,]*(\.[0-9]+)?", t):
        return t.replace(",", "")
    return t


def rows_of(table: Node):
    rows = []
    for tr in (e for e in table.elements() if e.tag == "tr"):
        rows.append([c for c in tr.children if isinstance(c, Node) and c.tag in ("td", "th")])
    return rows


def title_parts(title: str):
    types = [m.group(1) for m in re.finditer(r"\(([^)]+)\)*", title)]
    op = types[-1] if types else None
    if op is None:
        return None, None, None
    rest = title.replace(op, "")
    m = re.search(r"([^(]+?)\s*\([^)]*\)", rest)
    if not m:
        name = None
    else:
        base = m.group(1).strip()
        remainder = rest.replace(base, "") if base else rest
        q = re.search(r"\(\w+\)", remainder)
        name = f"{base} {q.group(0)}" if q else base
    norm = re.sub(r"\s+", "", re.sub(r"[0-9]+", "Unknown", op.replace("(Toll", "")), flags=re.ASCII)
    return op, name, norm


def first_digits(v):
    if v is None:
        return None
    m = re.search(r"[0-9]+", v)
    return m.group(0) if m else None


def model(page_id, url, status_code, html):
    """Status, reason and parsed fields of one page, following the documented rules."""
    out = {"page_id": page_id, "plaza_id": url_id(url), "reason": None}
    if status_code != 200 or html is None:
        out["reason"] = "no_response"
        return out
    if out["plaza_id"] is None:
        out["reason"] = "no_id"
        return out
    root = parse(html)
    block = root.find(lambda e: "PA15" in e.classes())
    p = block.find(lambda e: e.tag == "p") if block else None
    lab = p.find(lambda e: e.tag == "lable") if p else None
    title = lab.text() if lab else None
    out["title"] = title
    if title is None or title.strip() == "":
        out["reason"] = "no_title"
        return out
    out["operation_type"], out["plaza_name"], out["normalized_type"] = title_parts(title)
    tables = [e for e in root.elements() if e.tag == "table" and "tollinfotbl" in e.classes()]
    if len(tables) < 2:
        out["reason"] = "missing_table"
        return out
    t1, t2 = tables[0], tables[1]

    def bad(t):
        nested = t.find(lambda e: e.tag == "table") is not None
        span = t.find(lambda e: "colspan" in e.attrs or "rowspan" in e.attrs) is not None
        return nested or span

    sheet_rows = rows_of(t2)
    out["sheet"] = [
        (c[0].text().strip() if c else None, value(c[1].text()) if len(c) > 1 else None) for c in sheet_rows
    ]
    if bad(t1) or bad(t2) or any(len(c) != 2 or any(x.tag == "th" for x in c) for c in sheet_rows):
        out["reason"] = "unsupported_table"
        return out
    fee_rows = rows_of(t1)
    headers = [c.text().strip() for c in fee_rows[0]] if fee_rows else []
    out["headers"] = headers
    fees = []
    for i, cells in enumerate(fee_rows[1:]):
        vals = [value(c.text()) for c in cells]
        if any(v is not None for v in vals):
            m = {}
            for j, h in enumerate(headers):
                if h not in m:
                    m[h] = vals[j] if j < len(vals) else None
            fees.append((i, m))
    out["fees"] = fees
    labels = [label for label, _ in out["sheet"]]
    if not fees:
        out["reason"] = "no_fee_rows"
    elif len(set(labels)) < len(labels):
        out["reason"] = "duplicate_label"
    elif any(r not in labels for r in REQUIRED):
        out["reason"] = "missing_label"
    elif out["plaza_name"] is None:
        out["reason"] = "bad_title"
    if out["reason"] is None:
        m = dict(out["sheet"])
        contact = m.get("Name / Contact Details of Incharge")
        date = m.get("Date of fee notification")
        dm = re.search(r"[0-9]{2}-[A-Za-z]+-[0-9]{4}", date) if date else None
        com = m.get("Commercial Operation Data")
        out["attributes"] = {
            "fee_notification_date": dm.group(0) if dm else None,
            "commercial_operation_date": com if com is not None else m.get("Commercial Operation Date"),
            "fee_rule": first_digits(m.get("Fee Rule")),
            "capital_cost": m.get("Capital Cost of Project (in Rs. Cr.)"),
            "revenue": first_digits(m.get("Cumulative Toll Revenue (in Rs. Cr.)")),
            "concession_period": m.get("Concessions Period"),
            "design_capacity": m.get("Design Capacity (PCU)"),
            "traffic": first_digits(m.get("Traffic (PCU/day)")),
            "target_traffic": first_digits(m.get("Target Traffic (PCU/day)")),
            "operator": m.get("Name of Concessionaire / OMT Contractor"),
            "contact_phone": first_digits(contact),
            "contact_name": contact.split("/", 1)[0].strip() if contact and "/" in contact else None,
        }
    return out
