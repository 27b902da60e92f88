"""Catalog operators: product-in-branch rows, their prices, taxes, codes, packs and options.

All joins are equi-joins within a company. The branch stock table is the large side; products,
categories, taxes, brands and parties are dimensions that grow with the number of companies, so
the planner decides per run whether a side is small enough to broadcast (measured against
``spark.sql.autoBroadcastJoinThreshold``) or needs a shuffle join. JSON columns are parsed once per
product, before any join that multiplies products by branches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions import jsonfields as J
from mostrador.functions.rounding import round_money, round_quantity
from mostrador.functions.text import leading_int, lenient_number
from mostrador.session import staged

CO = "id_empresa"
PAGE_SIZE = 50_000
MAX_TIERS = 10
OPEN_TIER_BOUND = 99999

# Names of the coded values.
TAX_TYPES = {1: "TAX_STANDARD", 2: "VALUE", 3: "ICO"}
TAX_CLASSES = {1: "TAXED", 2: "EXCLUDED", 3: "EXEMPT"}


def _flag(c: Column | str) -> Column:
    """A 0/1 flag as boolean: true only when it equals 1; null and other values are false."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col == 1, F.lit(False))


def _decode(c: Column | str, names: dict[int, str], default: str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for code, name in names.items():
        expr = (F.when(col == code, name) if expr is None else expr.when(col == code, name))
    return expr.otherwise(default)


# --- base rows ---------------------------------------------------------------------------------

def catalog_base(branch_rows: DataFrame, products: DataFrame, categories: DataFrame,
                 taxes: DataFrame, brands: DataFrame, parties: DataFrame) -> DataFrame:
    """Branch rows inner-joined to product, category, tax and brand; left-joined to supplier."""
    p = products.withColumnRenamed("nota", "nota_producto").withColumnRenamed("sku", "source_sku")
    cat = categories.select(CO, "id_categoria", "nombre_categoria",
                            F.col("id_categoria_padre").alias("categoria_padre"))
    tax = taxes.select(CO, "id_impuesto", "nombre_impuesto", "valor_impuesto", "tipo_impuesto",
                       "clasificacion_tributaria")
    br = brands.select(CO, "id_marca", "nombre_marca")
    sup = parties.select(CO, F.col("id_cliente").alias("id_proveedor"),
                         F.col("nombre_cliente").alias("nombre_proveedor"),
                         F.col("identificacion").alias("identificacion_proveedor"))
    return (branch_rows.join(p, [CO, "id_producto"])
            .join(cat, [CO, "id_categoria"])
            .join(tax, [CO, "id_impuesto"])
            .join(br, [CO, "id_marca"])
            .join(sup, [CO, "id_proveedor"], "left"))


def catalog_join(base: DataFrame) -> DataFrame:
    return base.select(CO, "id", "id_sucursal", "id_producto", "nombre", "precio_venta",
                       "precio_venta_online", "existencias", "nombre_categoria",
                       "nombre_impuesto", "valor_impuesto", "nombre_marca", "nombre_proveedor",
                       "identificacion_proveedor")


def offered(branch_active: str = "es_activo") -> Column:
    return ((F.col(branch_active) == 1) & (F.col("mostrar_tienda_linea") == 1)
            & F.col("id_padre").isNull())


def named() -> Column:
    return F.col("nombre").isNotNull() & (F.length("nombre") > 3)


def sellable_products(products: DataFrame, branch_rows: DataFrame) -> DataFrame:
    """Product-branch pairs offered online: not ingredient, active, shown, parentless, named."""
    p = products.select(CO, "id_producto", "nombre", "es_ingrediente", "mostrar_tienda_linea",
                        "id_padre")
    b = branch_rows.select(CO, "id", "id_producto", "id_sucursal", "es_activo")
    return (b.join(p, [CO, "id_producto"])
            .where((F.col("es_ingrediente") == 0) & offered() & named())
            .select(CO, "id_sucursal", "id_producto", "id", "nombre"))


def component_products(base: DataFrame) -> DataFrame:
    """Base rows a compound may reference: active, shown online and parentless."""
    return base.where(offered()).select(CO, "id_sucursal", "id_producto", "id")


def catalog_page(base: DataFrame, page_size: int = PAGE_SIZE, bucket_ids: int = 4096
                 ) -> DataFrame:
    """Zero-based page of each sellable row, numbered per branch by product id then row id.

    Numbering runs before the name test, so dropped names keep their positions. The rank is
    computed without one window over a whole branch (a branch may hold a large share of rows):
    product ids are grouped into ranges of ``bucket_ids``; row counts per range are pre-aggregated,
    turned into per-range offsets with a window over the (much smaller) range table, and each row
    is ranked only within its range. The candidates' keys are written first, so ``base`` is joined once.
    """
    cand = base.where((F.col("es_ingrediente") == 0) & offered()).select(
        CO, "id_sucursal", "id_producto", "id", "nombre")
    cand = staged(cand.withColumn("bucket", F.floor(F.col("id_producto") / bucket_ids)), "catalog-page")
    counts = cand.groupBy(CO, "id_sucursal", "bucket").agg(F.count("*").alias("n"))
    w_off = (Window.partitionBy(CO, "id_sucursal").orderBy("bucket")
             .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("offset", F.coalesce(F.sum("n").over(w_off), F.lit(0)))
    w_in = Window.partitionBy(CO, "id_sucursal", "bucket").orderBy("id_producto", "id")
    ranked = (cand.withColumn("pos", F.row_number().over(w_in) - 1)
              .join(offsets.select(CO, "id_sucursal", "bucket", "offset"),
                    [CO, "id_sucursal", "bucket"]))
    number = F.col("offset") + F.col("pos")
    return (ranked.where(named())
            .select(CO, "id_sucursal", "id_producto", "id",
                    F.floor(number / page_size).cast("int").alias("page")))


def select_page(pages: DataFrame, page: int | None) -> DataFrame:
    """Rows of one requested page; a missing or negative page means page 0."""
    p = 0 if page is None or page < 0 else int(page)
    return pages.where(F.col("page") == p)


# --- per-row values ----------------------------------------------------------------------------

def category_path(products: DataFrame, categories: DataFrame) -> DataFrame:
    """(category, subcategory) following the category parent one level."""
    own = categories.select(CO, "id_categoria", F.col("nombre_categoria").alias("own_name"),
                            F.col("id_categoria_padre").alias("parent_id"), F.lit(True).alias("found"))
    parent = categories.select(CO, F.col("id_categoria").alias("parent_id"),
                               F.col("nombre_categoria").alias("parent_name"),
                               F.lit(True).alias("parent_found"))
    j = (products.select(CO, "id_producto", "id_categoria")
         .join(own, [CO, "id_categoria"], "left")
         .join(parent, [CO, "parent_id"], "left"))
    category = (F.when(F.col("found").isNull(), F.lit(""))
                .when(F.col("parent_id").isNull(), F.col("own_name"))
                .otherwise(F.when(F.col("parent_found"), F.col("parent_name")).otherwise("")))
    sub = F.when(F.col("found").isNotNull() & F.col("parent_id").isNotNull(), F.col("own_name"))
    return j.select(CO, "id_producto", category.alias("category"),
                    sub.cast("string").alias("subcategory"))


def price_columns(precio_venta: Column, precio_online: Column, rate_col: Column,
                  excise_col: Column, stamp_col: Column, con_impuestos: Column,
                  agregado: Column, licores: Column, estampilla: Column) -> dict[str, Column]:
    """Net price, taxes and total under the branch's selling mode, in doubles and in order."""
    online = precio_online.cast("double")
    regular = precio_venta.cast("double")
    rate0 = rate_col.cast("double")
    gross = F.when((online == 0) & (regular > 0), regular).otherwise(online)
    net0 = F.when(rate0 > 0, gross / (rate0 / 100 + 1)).otherwise(gross)
    liquor = (licores == 1) & (estampilla == 1)
    excise0 = F.when(liquor, excise_col.cast("double")).otherwise(F.lit(0.0))
    stamp0 = F.when(liquor, stamp_col.cast("double")).otherwise(F.lit(0.0))
    untaxed = (con_impuestos == 0) & (agregado == 0)
    rate1 = F.when(untaxed, F.lit(0.0)).otherwise(rate0)
    excise1 = F.when(untaxed, F.lit(0.0)).otherwise(excise0)
    stamp1 = F.when(untaxed, F.lit(0.0)).otherwise(stamp0)
    total0 = net0 * (rate1 / 100 + 1)
    tax_value0 = total0 - net0
    total1 = total0 + excise1 + stamp1
    added = (con_impuestos == 0) & (agregado == 1)
    zero = F.lit(0.0)
    net = F.when(added, total1).otherwise(net0)
    return {
        "unit_price": net,
        "tax": F.when(added, zero).otherwise(rate1),
        "tax_value": F.when(added, zero).otherwise(tax_value0),
        "departmental_consumption_tax": F.when(added, zero).otherwise(excise1),
        "stamp_tax": F.when(added, zero).otherwise(stamp1),
        "total_price": round_money(total1),
    }


def _price_inputs(products: DataFrame, branch_rows: DataFrame, branches: DataFrame,
                  taxes: DataFrame) -> DataFrame:
    p = products.select(CO, "id_producto", "total_impoconsumo", "total_estampilla")
    s = branches.select(CO, "id_sucursal", "vender_con_impuestos", "vender_impuestos_agregado",
                        "activar_venta_compra_licores", "vender_ip_estampilla")
    t = taxes.select(CO, "id_impuesto", "valor_impuesto")
    return (branch_rows.select(CO, "id", "id_producto", "id_sucursal", "id_impuesto",
                               "precio_venta", "precio_venta_online")
            .join(p, [CO, "id_producto"]).join(s, [CO, "id_sucursal"]).join(t, [CO, "id_impuesto"]))


def price_and_tax(products: DataFrame, branch_rows: DataFrame, branches: DataFrame,
                  taxes: DataFrame) -> DataFrame:
    j = _price_inputs(products, branch_rows, branches, taxes)
    cols = price_columns(F.col("precio_venta"), F.col("precio_venta_online"),
                         F.col("valor_impuesto"), F.col("total_impoconsumo"),
                         F.col("total_estampilla"), F.col("vender_con_impuestos"),
                         F.col("vender_impuestos_agregado"),
                         F.col("activar_venta_compra_licores"), F.col("vender_ip_estampilla"))
    return j.select(CO, "id", *[c.alias(n) for n, c in cols.items()])


def decode_columns() -> dict[str, Column]:
    return {
        "sku": F.col("id_producto").cast("string"),
        "tax_type": _decode("tipo_impuesto", TAX_TYPES, "TAX_STANDARD"),
        "tax_classification": _decode("clasificacion_tributaria", TAX_CLASSES, "TAXED"),
        "product_type": F.when(F.col("id_tipo_producto") == 2, "COMPOUND").otherwise("STANDARD"),
        "is_active": _flag("es_activo"),
        "online_store": _flag("mostrar_tienda_linea"),
        "inventory_control": _flag("controla_inventario_tienda_linea"),
        "is_service": _flag("es_servicio"),
        "sell_only_presentation": _flag("vender_solo_presentacion"),
    }


def decode_product_codes(products: DataFrame, branch_rows: DataFrame, taxes: DataFrame
                         ) -> DataFrame:
    p = products.select(CO, "id_producto", "id_tipo_producto", "mostrar_tienda_linea",
                        "controla_inventario_tienda_linea", "es_servicio",
                        "vender_solo_presentacion")
    t = taxes.select(CO, "id_impuesto", "tipo_impuesto", "clasificacion_tributaria")
    j = (branch_rows.select(CO, "id", "id_producto", "id_impuesto", "es_activo")
         .join(p, [CO, "id_producto"]).join(t, [CO, "id_impuesto"]))
    return j.select(CO, "id", "id_producto", *[c.alias(n) for n, c in decode_columns().items()])


def round_quantity_rows(branch_rows: DataFrame) -> DataFrame:
    return branch_rows.select(CO, "id", round_quantity("existencias").alias("stock"),
                              round_quantity("stock_minino").alias("stock_min"),
                              round_quantity("stock_maximo").alias("stock_max"))


def round_money_rows(branch_rows: DataFrame) -> DataFrame:
    return branch_rows.select(CO, "id", round_money("precio_venta").alias("precio"),
                              round_money("precio_venta_online").alias("precio_online"),
                              round_money("precio_compra").alias("compra"))


def lenient_number_rows(taxes: DataFrame) -> DataFrame:
    return taxes.select(CO, "id_impuesto", F.col("nombre_impuesto").alias("tax_name"),
                        lenient_number("nombre_impuesto").alias("name_tax"))


# --- pack sizes --------------------------------------------------------------------------------

def _tier_candidates(pack: Column) -> Column:
    """Array of the tiers a pack emits, following the stop rules over keys 1..10."""
    tiers = []
    alive = None
    for j in range(1, MAX_TIERS + 1):
        present = J.field(pack, f"$.cantDes{j}").isNotNull()
        qty_to = J.number(pack, f"$.cantHas{j}")
        next_exists = J.field(pack, f"$.cantHas{j + 1}").isNotNull()
        next_to = J.number(pack, f"$.cantHas{j + 1}")
        online_txt = J.text(pack, f"$.precio{j}_online")
        online = online_txt.try_cast("double")
        regular = J.number(pack, f"$.precio{j}")
        price = (F.when(online_txt.isNull(), F.lit(None).cast("double"))
                 .when(((online == 0) | (F.trim(online_txt) == "")) & (regular > 0), regular)
                 .otherwise(online))
        emitted = present if alive is None else (alive & present)
        stop = F.coalesce(qty_to >= OPEN_TIER_BOUND, F.lit(False)) | F.coalesce(
            next_exists & (qty_to > next_to), F.lit(False))
        tiers.append(F.struct(F.lit(j).alias("tier"), emitted.alias("emitted"),
                              J.number(pack, f"$.cantDes{j}").alias("qty_from"),
                              qty_to.alias("qty_to"), price.alias("price")))
        alive = emitted & ~stop
    return F.filter(F.array(*tiers), lambda t: t["emitted"])


def parse_packs(products: DataFrame) -> DataFrame:
    """One row per pack of each product whose pack JSON is an array, with its tiers array."""
    v = J.parse("presentaciones")
    p = products.select(CO, "id_producto", v.alias("v")).where(J.is_array(F.col("v")))
    packs = p.select(CO, "id_producto", F.posexplode(J.elements(F.col("v"))).alias("pack", "pv"))
    pv = F.col("pv")
    return packs.select(
        CO, "id_producto", F.col("pack").cast("int").alias("pack"),
        J.text(pv, "$.presentacion").alias("name"),
        F.coalesce(J.number(pv, "$.favorito") == 1, F.lit(False)).alias("favorite"),
        J.text(pv, "$.codigoBarras").alias("barcode"),
        J.number(pv, "$.equivalencia").alias("equivalence"),
        F.transform(_tier_candidates(pv), lambda t: F.struct(
            t["tier"].alias("tier"), t["qty_from"].alias("qty_from"),
            t["qty_to"].alias("qty_to"), t["price"].alias("price"))).alias("tiers"))


def presentation_tiers(products: DataFrame) -> DataFrame:
    packs = parse_packs(products)
    return packs.select(CO, "id_producto", "pack", F.inline("tiers"), "name", "favorite",
                        "barcode", "equivalence").select(
        CO, "id_producto", "pack", "tier", "name", "favorite", "barcode", "equivalence",
        "qty_from", "qty_to", "price")


# --- option groups -----------------------------------------------------------------------------

def parse_option_groups(products: DataFrame) -> DataFrame:
    """One row per option of each compound's option JSON (a group without options: one row)."""
    v = J.parse("configuracion_dinamica")
    p = (products.where(F.col("id_tipo_producto") == 2)
         .select(CO, "id_producto", v.alias("v")).where(J.is_array(F.col("v"))))
    groups = p.select(CO, "id_producto", F.posexplode(J.elements(F.col("v"))).alias("grp", "g"))
    g = F.col("g")
    groups = groups.select(
        CO, "id_producto", F.col("grp").cast("int").alias("grp"),
        J.text(g, "$.titulo").alias("title"),
        F.when(J.text(g, "$.tipo") == "opcion", "option").otherwise("option_multiple")
        .alias("group_type"),
        F.coalesce(J.number(g, "$.permitirMarcarMultiplesOpciones") == 1, F.lit(False))
        .alias("multiple_choices"),
        leading_int(J.text(g, "$.cantidad_opciones"), None).alias("maximum_options"),
        leading_int(J.text(g, "$.cantidad_opciones_minima"), None).alias("minimum_options"),
        J.number(g, "$.orden").cast("int").alias("display_order"),
        F.coalesce(J.elements(g, "$.opciones"), F.array().cast("array<variant>")).alias("opts"))
    opts = groups.select("*", F.posexplode_outer("opts").alias("opt", "o")).drop("opts")
    o = F.col("o")
    qty = round_quantity(lenient_number(J.text(o, "$.cantidad")), 2, clamp=True)
    return opts.select(
        CO, "id_producto", "grp", "title", "group_type", "multiple_choices", "maximum_options",
        "minimum_options", "display_order", F.col("opt").cast("int").alias("opt"),
        J.text(o, "$.id_producto").try_cast("bigint").alias("option_product"),
        F.when(o.isNotNull(), F.coalesce(round_money(lenient_number(J.text(o, "$.precio"))),
                                         F.lit(0.0))).alias("price"),
        F.when(o.isNotNull(), qty).alias("quantity"),
        F.when(o.isNotNull(), F.coalesce(J.text(o, "$.alias"), F.lit(""))).alias("alias"))


def compound_options(products: DataFrame, branch_rows: DataFrame, components: DataFrame
                     ) -> DataFrame:
    """Option rows for every branch row of a compound, flagging options found in that branch."""
    opts = parse_option_groups(products)
    rows = branch_rows.select(CO, "id_producto", "id_sucursal")
    avail = components.select(CO, "id_sucursal", F.col("id_producto").alias("option_product"),
                              F.lit(True).alias("has_product")).distinct()
    return (rows.join(opts, [CO, "id_producto"])
            .join(avail, [CO, "id_sucursal", "option_product"], "left")
            .select(CO, "id_sucursal", "id_producto", "grp", "title", "group_type",
                    "multiple_choices", "maximum_options", "minimum_options", "display_order",
                    "opt", "option_product", "price", "quantity", "alias",
                    F.when(F.col("opt").isNull(), F.lit(None).cast("boolean"))
                    .otherwise(F.coalesce("has_product", F.lit(False))).alias("has_product")))


# --- ingredients -------------------------------------------------------------------------------

def bill_of_materials(compound_config: DataFrame, products: DataFrame, branch_rows: DataFrame,
                      components: DataFrame) -> DataFrame:
    """Active ingredients of every compound's branch rows, quantity clamped at 0.

    ``compound_config`` has ``id_empresa, id, id_producto`` (ingredient), ``id_producto_compuesto``,
    ``unidades`` and ``es_activo``. ``has_product`` tells whether the ingredient is a component
    product in that branch; ingredients are ordered by config row id.
    """
    compounds = (products.where(F.col("id_tipo_producto") == 2).select(CO, "id_producto")
                 .join(branch_rows.select(CO, "id_producto", "id_sucursal"), [CO, "id_producto"])
                 .withColumnRenamed("id_producto", "id_producto_compuesto"))
    cfg = compound_config.where(F.col("es_activo") == 1).select(
        CO, F.col("id").alias("id_config"), F.col("id_producto").alias("id_ingrediente"),
        "id_producto_compuesto", round_quantity("unidades", 2, clamp=True).alias("quantity"))
    avail = components.select(CO, "id_sucursal", F.col("id_producto").alias("id_ingrediente"),
                              F.lit(True).alias("has_product")).distinct()
    return (compounds.join(cfg, [CO, "id_producto_compuesto"])
            .join(avail, [CO, "id_sucursal", "id_ingrediente"], "left")
            .select(CO, "id_sucursal", "id_producto_compuesto", "id_config", "id_ingrediente",
                    "quantity", F.coalesce("has_product", F.lit(False)).alias("has_product")))


# --- images ------------------------------------------------------------------------------------

def product_image(images: DataFrame, url_prefix: str) -> DataFrame:
    """One image per product: the lowest-id ``tipo = 1`` image whose external id is the product.

    The file is ``<id>-400.<ext2>``, except ``<id>.<ext1>`` when ``ext1`` is null (rendered
    ``null``) or empty, as the image store names them.
    """
    pick = (images.where(F.col("tipo") == 1)
            .groupBy(CO, F.col("id_externo").alias("id_producto"))
            .agg(F.min_by(F.struct("id_imagen", "ext1", "ext2"), "id_imagen").alias("img")))
    ext1, ext2, iid = F.col("img.ext1"), F.col("img.ext2"), F.col("img.id_imagen").cast("string")
    fname = (F.when(ext1.isNull(), F.concat(iid, F.lit(".null")))
             .when(ext1 == "", F.concat(iid, F.lit(".")))
             .otherwise(F.concat(iid, F.lit("-400."), F.coalesce(ext2, F.lit("null")))))
    ext = F.when(ext1.isNull() | (ext1 == ""), ext1).otherwise(ext2)
    url = F.concat(F.lit(url_prefix.rstrip("/") + "/"), F.col(CO).cast("string"),
                   F.lit("/imagenes/"), fname)
    return pick.select(CO, "id_producto", F.col("img.id_imagen").alias("id_imagen"),
                       ext.alias("ext"), url.alias("url_imagen"))


# --- dimension listings ------------------------------------------------------------------------

def category_list(categories: DataFrame) -> DataFrame:
    return categories.select(CO, "id_categoria", "nombre_categoria", "id_categoria_padre",
                             "es_activo", "id_imagen", "es_visible_tienda", "mostrar_tienda_linea",
                             "mostrar_catalogo_linea", "metadata", "alias")
