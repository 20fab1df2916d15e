"""Parse a stored HTML page once into the fragments the extraction rules need.

This is the package's only Python stage.  Scoped DOM questions -- "the first ``li``
inside an element whose class contains ``featuresList``", "the value wrapper under the
label's parent" -- need a tree, which regular expressions cannot give, and Spark's
``xpath`` functions reject the broken markup that real pages carry.  The parser builds
a light tree with the standard library's ``html.parser`` (tolerant of unclosed and void
tags, entities decoded) and returns only raw fragments: text-node lists, attribute
values and script bodies.  Every rule applied to those fragments (stripping, joining,
regexes, JSON) is a Spark column expression in ``abodeflow.operators.extract``.

Tree rules follow the common lenient parser behaviour: void elements never hold
children; an end tag closes the nearest open element of that name and everything
opened inside it, and is ignored when no such element is open; text inside ``script``,
``style`` and ``template`` is not page text; comments are not text; ``<![CDATA[..]]>``
is text.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
NON_TEXT_CONTAINERS = frozenset({"script", "style", "template"})

_NODES = T.ArrayType(T.StringType())

FRAGMENT_SCHEMA = T.StructType(
    [
        # Bodies of <script type="application/ld+json">, in page order ('' when empty).
        T.StructField("ld_scripts", _NODES),
        # Text nodes of the first h1 (NULL: no h1) and of the first address inside it.
        T.StructField("h1_nodes", _NODES),
        T.StructField("h1_address_nodes", _NODES),
        # Text nodes of the first address element in the page.
        T.StructField("address_nodes", _NODES),
        # Text nodes of the element with id="detailed-desc".
        T.StructField("desc_nodes", _NODES),
        # content of the first meta[property=og:title] / meta[name=description];
        # NULL when the element is missing, '' when it has no content attribute.
        T.StructField("og_title", T.StringType()),
        T.StructField("meta_description", T.StringType()),
        # Label/value pairs: elements whose class contains ntsInfoItemTitle and the
        # first ntsInfoItemTextWrapper among the label parent's descendants.
        T.StructField(
            "facts",
            T.ArrayType(
                T.StructType(
                    [T.StructField("label", _NODES), T.StructField("value", _NODES)]
                )
            ),
        ),
        # Text nodes of each li inside an element whose class contains featuresList.
        T.StructField("feature_items", T.ArrayType(_NODES)),
        # Per gallery slide (data-key starting gallery-slide): srcset of each
        # <source type="image/jpeg"> in it ('' when the attribute is missing).
        T.StructField("gallery_slides", T.ArrayType(_NODES)),
        # First p whose class contains contactTitle (NULL: none).
        T.StructField("contact_title_nodes", _NODES),
        # alt of the first img whose class contains contactLogo (NULL: no such img).
        T.StructField("contact_logo_alt", T.StringType()),
        # Unstripped text nodes of the first div whose class contains 'contact',
        # else 'Contact' (NULL: neither).
        T.StructField("contact_nodes", _NODES),
    ]
)


class _Element:
    __slots__ = ("name", "attrs", "children", "parent")

    def __init__(self, name, attrs, parent):
        self.name = name
        self.attrs = attrs
        self.children = []
        self.parent = parent


class _TreeBuilder(HTMLParser):
    """Builds ``_Element`` trees; text children are ``str`` (page text) or ``_Hidden``."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Element("#root", {}, None)
        self.stack = [self.root]
        self.hidden_depth = 0
        self.in_text = False

    def parse_marked_section(self, i, report=1):
        """Skips a marked section of an unknown kind (``<![foo[...``) as a comment, so the
        rest of the page is still read."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag, attrs):
        self.in_text = False
        self._open(tag, attrs, closes_itself=tag in VOID_ELEMENTS)

    def handle_startendtag(self, tag, attrs):
        self.in_text = False
        self._open(tag, attrs, closes_itself=True)

    def _open(self, tag, attrs, closes_itself):
        values = {}
        for key, value in attrs:
            values[key] = "" if value is None else value
        if "class" in values:
            values["class"] = " ".join(values["class"].split())
        element = _Element(tag, values, self.stack[-1])
        self.stack[-1].children.append(element)
        if not closes_itself:
            self.stack.append(element)
            if tag in NON_TEXT_CONTAINERS:
                self.hidden_depth += 1

    def handle_endtag(self, tag):
        self.in_text = False
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].name == tag:
                for element in self.stack[i:]:
                    if element.name in NON_TEXT_CONTAINERS:
                        self.hidden_depth -= 1
                del self.stack[i:]
                return

    def handle_data(self, data):
        if not data:
            return
        parent = self.stack[-1]
        kind = _Hidden if self.hidden_depth else str
        if self.in_text and parent.children and type(parent.children[-1]) is kind:
            # One text run may arrive in several pieces; keep it one node.
            parent.children[-1] = kind(parent.children[-1] + data)
        else:
            parent.children.append(kind(data))
        self.in_text = True

    def handle_comment(self, data):
        self.in_text = False

    def handle_decl(self, decl):
        self.in_text = False

    def handle_pi(self, data):
        self.in_text = False

    def unknown_decl(self, data):
        self.in_text = False
        if data.upper().startswith("CDATA["):
            self.handle_data(data[6:])
            self.in_text = False


class _Hidden(str):
    """Text of script, style or template: part of the tree, not of page text."""


def _iter_elements(element):
    """Descendant elements of ``element`` in document order (``element`` excluded)."""
    todo = list(reversed(element.children))
    while todo:
        node = todo.pop()
        if isinstance(node, _Element):
            yield node
            todo.extend(reversed(node.children))


def _text_nodes(element):
    """Page text nodes under ``element`` in document order, unstripped."""
    out = []
    todo = list(reversed(element.children))
    while todo:
        node = todo.pop()
        if isinstance(node, _Element):
            todo.extend(reversed(node.children))
        elif not isinstance(node, _Hidden):
            out.append(str(node))
    return out


def _script_body(element):
    """A script's raw body; '' when it has none."""
    return "".join(str(c) for c in element.children if isinstance(c, str))


def _has_class(element, needle):
    return needle in element.attrs.get("class", "")


def _first(elements, predicate):
    for e in elements:
        if predicate(e):
            return e
    return None


EMPTY_FRAGMENTS = {
    "ld_scripts": [],
    "h1_nodes": None,
    "h1_address_nodes": None,
    "address_nodes": None,
    "desc_nodes": None,
    "og_title": None,
    "meta_description": None,
    "facts": [],
    "feature_items": [],
    "gallery_slides": [],
    "contact_title_nodes": None,
    "contact_logo_alt": None,
    "contact_nodes": None,
}


def page_fragments_of(html):
    """Fragments of one page as a dict matching ``FRAGMENT_SCHEMA``; None for NULL html.
    A page the parser cannot read gives no fragments (so no listing), never a failed
    task."""
    if html is None:
        return None
    try:
        return _fragments(html)
    except Exception:
        return dict(EMPTY_FRAGMENTS)


def _fragments(html):
    builder = _TreeBuilder()
    try:
        builder.feed(html)
        builder.close()
        return _fragments_of_tree(builder.root)
    finally:
        # Parents and children hold each other.  Taken apart, a page's tree is freed at
        # once instead of waiting, with its text, for the garbage collector.
        for element in list(_iter_elements(builder.root)):
            element.parent = None


def _fragments_of_tree(root):
    elements = list(_iter_elements(root))

    ld_scripts = [
        _script_body(e)
        for e in elements
        if e.name == "script" and e.attrs.get("type") == "application/ld+json"
    ]
    h1 = _first(elements, lambda e: e.name == "h1")
    h1_address = _first(_iter_elements(h1), lambda e: e.name == "address") if h1 else None
    address = _first(elements, lambda e: e.name == "address")
    desc = _first(elements, lambda e: e.attrs.get("id") == "detailed-desc")
    og = _first(elements, lambda e: e.name == "meta" and e.attrs.get("property") == "og:title")
    meta_desc = _first(
        elements, lambda e: e.name == "meta" and e.attrs.get("name") == "description"
    )

    facts = []
    for label in elements:
        if not _has_class(label, "ntsInfoItemTitle"):
            continue
        scope = label.parent
        wrapper = _first(
            _iter_elements(scope), lambda e: _has_class(e, "ntsInfoItemTextWrapper")
        )
        facts.append(
            {
                "label": _text_nodes(label),
                "value": _text_nodes(wrapper) if wrapper is not None else None,
            }
        )

    feature_items = []
    seen_li = set()
    for holder in elements:
        if _has_class(holder, "featuresList"):
            for li in _iter_elements(holder):
                if li.name == "li" and id(li) not in seen_li:
                    seen_li.add(id(li))
                    feature_items.append((li, _text_nodes(li)))
    # select() returns matches once each, in document order.
    order = {id(e): i for i, e in enumerate(elements)}
    feature_items.sort(key=lambda pair: order[id(pair[0])])

    slides = []
    for slide in elements:
        if slide.attrs.get("data-key", "").startswith("gallery-slide"):
            slides.append(
                [
                    s.attrs.get("srcset", "")
                    for s in _iter_elements(slide)
                    if s.name == "source" and s.attrs.get("type") == "image/jpeg"
                ]
            )

    title = _first(elements, lambda e: e.name == "p" and _has_class(e, "contactTitle"))
    logo = _first(elements, lambda e: e.name == "img" and _has_class(e, "contactLogo"))
    contact = _first(elements, lambda e: e.name == "div" and _has_class(e, "contact"))
    if contact is None:
        contact = _first(elements, lambda e: e.name == "div" and _has_class(e, "Contact"))

    return {
        "ld_scripts": ld_scripts,
        "h1_nodes": _text_nodes(h1) if h1 is not None else None,
        "h1_address_nodes": _text_nodes(h1_address) if h1_address is not None else None,
        "address_nodes": _text_nodes(address) if address is not None else None,
        "desc_nodes": _text_nodes(desc) if desc is not None else None,
        "og_title": og.attrs.get("content", "") if og is not None else None,
        "meta_description": meta_desc.attrs.get("content", "") if meta_desc is not None else None,
        "facts": facts,
        "feature_items": [nodes for _, nodes in feature_items],
        "gallery_slides": slides,
        "contact_title_nodes": _text_nodes(title) if title is not None else None,
        "contact_logo_alt": logo.attrs.get("alt", "") if logo is not None else None,
        "contact_nodes": _text_nodes(contact) if contact is not None else None,
    }


def parse_page(html):
    """``page_fragments_of`` for a column: NULL html gives a struct of NULLs."""
    return page_fragments_of(html) or {}


# Pages are large, so they go to Python a hundred rows at a time (Spark's default) and not in
# Arrow batches, of which each worker would hold up to 10,000 pages or 64 MB and their fragments.
# Marked nondeterministic so the optimizer never copies the parse into a second place
# (for example below a repartition, to evaluate a pushed-down filter): each page is
# parsed exactly once where the plan puts it.
page_fragments = F.udf(parse_page, FRAGMENT_SCHEMA, useArrow=False).asNondeterministic()
