"""Reference implementation of price quote extraction, using a tree built with ``html.parser``."""

import re
from html.parser import HTMLParser


class Node:
    def __init__(self, tag, attributes, parent):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children = []

    def walk(self):
        """Yield (parent, child) for each descendant in document order, including text nodes."""
        for child in self.children:
            yield self, child
            if isinstance(child, Node):
                yield from child.walk()

    def below(self, tag=None, css_class=None, element_id=None):
        return [
            node
            for _, node in self.walk()
            if isinstance(node, Node)
            and tag in (None, node.tag)
            and css_class in (None, *node.attributes.get("class", "").split())
            and element_id in (None, node.attributes.get("id"))
        ]

    @property
    def text(self):
        return "".join(
            child.strip() for _, child in self.walk() if isinstance(child, str)
        )


class TreeBuilder(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.root = self.current = Node(None, {}, None)
        self.in_text = False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {name: value or "" for name, value in attrs}, self.current)
        self.current.children.append(node)
        self.in_text = False
        if tag not in ("br", "hr", "img", "input", "link", "meta"):
            self.current = node

    def handle_endtag(self, tag):
        self.in_text = False
        if tag == self.current.tag:
            self.current = self.current.parent

    def handle_comment(self, data):
        self.in_text = False

    def handle_data(self, data):
        if self.current.tag not in ("script", "style"):
            self.current.children.append(
                (self.current.children.pop() if self.in_text else "") + data
            )
            self.in_text = True


def number(text):
    match = re.search("[0-9]+([.,][0-9]+)?", text)
    return float(match[0].replace(",", ".")) if match else None


def extract_cell_texts(rows, *css_classes):
    cells = [[row.below(css_class=name) for name in css_classes] for row in rows]
    return (
        [[matches[0].text for matches in row] for row in cells]
        if all(map(all, cells))
        else []
    )


def table_quotes(root):
    tables = root.below(element_id="tabela-precos")
    rows = tables[0].below("tr", "produto-row") if tables else []
    cells = extract_cell_texts(
        rows, "nome", "categoria", "preco", "concorrente", "estoque"
    )
    return [
        (name, category, number(price), store, stock)
        for name, category, price, store, stock in cells
    ]


def card_quotes(root):
    grid_nodes = {
        node for grid in root.below(element_id="price-grid") for node in grid.below()
    }
    cards = [card for card in root.below(css_class="price-card") if card in grid_nodes]
    attr_getters = [card.attributes.get for card in cards]
    cells = extract_cell_texts(cards, "pc-cat", "pc-price", "pc-stock")
    return [
        (
            get_attr("data-product"),
            category,
            number(price),
            get_attr("data-store"),
            stock,
        )
        for get_attr, (category, price, stock) in zip(attr_getters, cells)
    ]


def composite_quotes(root):
    bodies = [
        body
        for table in root.below(css_class="comparativo")[:1]
        for body in table.below("tbody")
    ]
    body_rows = {row for body in bodies for row in body.below("tr")}
    rows = [row for row in root.below("tr") if row in body_rows]
    quotes = []
    for item, price, store, stock in extract_cell_texts(
        rows, "col-item", "col-valor", "col-loja", "col-disp"
    ):
        name, _, category = item[:-1].rpartition("(")
        has_category = item.endswith(")") and category and ")" not in category
        has_category = has_category and name[-1:].isspace() and "\n" not in name[:-1]
        product = (name.strip(), category.strip()) if has_category else (item, None)
        quotes.append((*product, number(price), store, stock))
    return quotes


def guessed_quotes(root):
    quotes, texts_by_parent = [], {}
    for element, text in root.walk():
        if element is not root and isinstance(text, str) and number(text) is not None:
            if element.parent not in texts_by_parent:
                texts = [node.text for node in element.parent.below()]
                texts_by_parent[element.parent] = [
                    *filter(None, texts),
                    None,
                    None,
                    None,
                    None,
                ]
            name, category, store, stock, *_ = texts_by_parent[element.parent]
            quotes.append((name, category, number(text), store, stock))
    return quotes


QUOTE_EXTRACTORS = {
    "A": table_quotes,
    "B": card_quotes,
    "C": composite_quotes,
    "fallback": guessed_quotes,
}


def reference_parse_page(html, strategies=tuple(QUOTE_EXTRACTORS)):
    """Return (strategy, quotes) for the first of ``strategies`` that extracts any quotes."""
    root = TreeBuilder(html).root
    results = ((name, QUOTE_EXTRACTORS[name](root)) for name in strategies)
    return next(((name, quotes) for name, quotes in results if quotes), ("nenhuma", []))
