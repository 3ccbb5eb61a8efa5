"""The structured ``Product`` records (JSON-LD) that product pages embed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_repeat,
    coalesce,
    concat,
    exists,
    flatten,
    forall,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    transform,
    when,
)

from shelfscope.functions.binding import ColumnOrName, bind, make_struct, singleton
from shelfscope.functions.json_values import (
    amount_at,
    elements,
    variant_at,
    parse_json,
    string_at,
)
from shelfscope.functions.markup import Selector
from shelfscope.operators.extraction.fetches import filter_successful_fetches

JSONLD_SELECTOR = Selector("script", having=("type", "application/ld+json"))

_GRAPH_PATH = '$["@graph"]'
_TYPE_PATH = '$["@type"]'


def _flatten_nodes(script: Column) -> Column:
    """The values of a script in document order, with arrays and ``@graph`` members opened to any depth.

    Expressions cannot recurse, so one level is opened per step; there cannot be more levels than opening brackets.
    """

    def entries(nodes: Column, opened: bool) -> Column:
        return transform(nodes, lambda node: make_struct(node=node, opened=lit(opened)))

    def open_one_level(entry: Column) -> Column:
        node = entry["node"]
        graph = entries(
            array_compact(singleton(variant_at(node, _GRAPH_PATH))), opened=False
        )
        with_graph = concat(entries(singleton(node), opened=True), graph)
        inside = coalesce(entries(elements(node), opened=False), with_graph)
        return when(entry["opened"], singleton(entry)).otherwise(inside)

    def progress(found: Column) -> Column:
        return make_struct(
            found=found, finished=forall(found, lambda entry: entry["opened"])
        )

    def step(so_far: Column, _: Column) -> Column:
        deeper = bind(flatten(transform(so_far["found"], open_one_level)), progress)
        return when(so_far["finished"], so_far).otherwise(deeper)

    without_trailing_commas = regexp_replace(script, r",(?=\s*[\]}])", "")
    root = singleton(coalesce(parse_json(script), parse_json(without_trailing_commas)))
    enough_steps = array_repeat(lit(0), regexp_count(script, lit(r"[\[{]")) + 1)
    return aggregate(enough_steps, bind(entries(root, opened=False), progress), step)[
        "found"
    ]["node"]


def _is_product(node: Column) -> Column:
    types = coalesce(
        elements(node, _TYPE_PATH), singleton(variant_at(node, _TYPE_PATH))
    )
    return exists(types, lambda name: lower(string_at(name)).contains("product"))


def _first_or_scalar(node: Column, name: str) -> Column:
    return coalesce(variant_at(node, f"$.{name}[0]"), variant_at(node, f"$.{name}"))


def _parse_product(node: Column) -> Column:
    def with_offer(offer: Column) -> Column:
        return make_struct(
            name=string_at(node, "$.name"),
            sku=string_at(node, "$.sku"),
            brand=coalesce(string_at(node, "$.brand"), string_at(node, "$.brand.name")),
            image_url=string_at(_first_or_scalar(node, "image")),
            price=coalesce(
                *(
                    amount_at(offer, f"$.{name}")
                    for name in ("price", "lowPrice", "highPrice")
                )
            ),
            availability=string_at(offer, "$.availability"),
        )

    return bind(_first_or_scalar(node, "offers"), with_offer)


def linked_products(body: ColumnOrName) -> Column:
    """A page's products in document order. Trailing commas are repaired; a script that is still invalid is skipped."""
    nodes = flatten(transform(JSONLD_SELECTOR.contents(body), _flatten_nodes))
    return transform(F.filter(nodes, _is_product), _parse_product)


def jsonld_products(payloads: DataFrame) -> DataFrame:
    """One row per structured product in saved product pages."""
    products = posexplode(linked_products("body")).alias("node_index", "product")
    rows = filter_successful_fetches(payloads, "product_page").select(
        "fetch_id", products
    )
    return rows.select("fetch_id", "node_index", "product.*")
