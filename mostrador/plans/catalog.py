"""Nested product catalog: one document per sellable product and branch, for every company.

The flat pieces come from the catalog operators and are assembled with joins and ordered
``collect_list``s:

* a *leaf* document per component row (branch row with product, category, tax, brand, supplier,
  prices, taxes, stock, codes, category path and image), written once and read both as the
  top-level document and as the product inside options and ingredients;
* option groups (``configuration_compound_dynamic``) from the option JSON, options in JSON order;
* ingredients (``configuration_compound``) from the compound configuration table, by row id;
* pack sizes (``presentations``) with their quantity price tiers.

Nested arrays are grouped per product (or product and branch) and are small; positions are carried
and sorted, because ``collect_list`` alone has no order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mostrador.functions.rounding import round_money, round_quantity
from mostrador.functions.text import lenient_number
from mostrador.operators import catalog as C
from mostrador.session import staged

CO = "id_empresa"

# Compound configuration rows: ingredient ``id_producto`` of compound ``id_producto_compuesto``.
COMPOUND_CONFIG_SCHEMA = T.StructType([
    T.StructField("id_empresa", T.LongType()), T.StructField("id", T.LongType()),
    T.StructField("id_producto", T.LongType()), T.StructField("id_producto_compuesto", T.LongType()),
    T.StructField("unidades", T.DecimalType(18, 4)), T.StructField("es_activo", T.IntegerType()),
])


def _leaf_struct(catalog_name: Column) -> Column:
    price = C.price_columns(F.col("precio_venta"), F.col("precio_venta_online"),
                            F.col("valor_impuesto"), F.col("total_impoconsumo"),
                            F.col("total_estampilla"), F.col("vender_con_impuestos"),
                            F.col("vender_impuestos_agregado"),
                            F.col("activar_venta_compra_licores"), F.col("vender_ip_estampilla"))
    codes = C.decode_columns()
    tax = F.struct(price["tax"].alias("tax"),
                   lenient_number("nombre_impuesto").alias("name_tax"),
                   price["tax_value"].alias("tax_value"),
                   price["departmental_consumption_tax"].alias("departmental_consumption_tax"),
                   price["stamp_tax"].alias("stamp_tax"),
                   codes["tax_type"].alias("tax_type"),
                   codes["tax_classification"].alias("tax_classification"),
                   F.col("nombre_impuesto").alias("tax_name"))
    return F.struct(
        F.col("id_producto").alias("id_product"), F.col("nombre").alias("name"),
        codes["sku"].alias("sku"), F.col("source_sku"), F.col("codigo_barras").alias("barcode"),
        round_quantity("existencias").alias("stock"), F.col("nombre_marca").alias("brand"),
        price["unit_price"].alias("unit_price"), price["total_price"].alias("total_price"),
        round_money("precio_compra").alias("purchase_price"),
        F.col("costo").cast("double").alias("cost"),
        round_quantity("stock_minino").alias("stock_min"),
        round_quantity("stock_maximo").alias("stock_max"),
        F.col("ubicacion").alias("warehouse_location"),
        codes["is_active"].alias("is_active"), codes["online_store"].alias("online_store"),
        tax.alias("tax"), F.lit("STANDARD").alias("product_type"),
        F.col("id_sucursal").alias("id_branch"), F.col("nombre_sucursal").alias("name_branch"),
        catalog_name.alias("catalog"), F.col("category"), F.col("subcategory"),
        F.col("nombre_proveedor").alias("supplier"),
        F.col("identificacion_proveedor").alias("identification_number_supplier"),
        F.lit(None).cast("string").alias("unit_measurement"),
        F.col("nota_producto").alias("note"), F.col("invima").alias("code_health_registration"),
        codes["inventory_control"].alias("inventory_control"),
        codes["is_service"].alias("is_service"), F.col("url_imagen"),
        F.col("base64_imagen"), codes["sell_only_presentation"].alias("sell_only_presentation"))


def leaf_documents(base: DataFrame, branches: DataFrame, products: DataFrame,
                   categories: DataFrame, images: DataFrame | None,
                   catalog_name: str | None) -> DataFrame:
    """Leaf document per component row, keyed by (company, branch, product, row id)."""
    s = branches.select(CO, "id_sucursal", "nombre_sucursal", "vender_con_impuestos",
                        "vender_impuestos_agregado", "activar_venta_compra_licores",
                        "vender_ip_estampilla")
    paths = C.category_path(products, categories)
    rows = (base.where(C.offered())
            .join(s, [CO, "id_sucursal"], "left")
            .join(paths, [CO, "id_producto"], "left"))
    if images is not None:
        img = images.select(CO, "id_producto", "url_imagen",
                            F.col("base64").alias("base64_imagen") if "base64" in images.columns
                            else F.lit(None).cast("string").alias("base64_imagen"))
        rows = rows.join(img, [CO, "id_producto"], "left")
    else:
        rows = rows.withColumn("url_imagen", F.lit(None).cast("string")) \
                   .withColumn("base64_imagen", F.lit(None).cast("string"))
    return rows.select(CO, "id_sucursal", "id_producto", "id", "nombre", "es_ingrediente",
                       "id_tipo_producto", "presentaciones", "configuracion_dinamica",
                       _leaf_struct(F.lit(catalog_name).cast("string")).alias("leaf"))


def _one_leaf_per_product(leaves: DataFrame) -> DataFrame:
    """The lowest-id component row of each (company, branch, product)."""
    return (leaves.groupBy(CO, "id_sucursal", "id_producto")
            .agg(F.min_by("leaf", "id").alias("leaf")))


def option_groups(products: DataFrame, sellable: DataFrame, leaves: DataFrame) -> DataFrame:
    """``configuration_compound_dynamic`` per sellable compound row."""
    opts = C.parse_option_groups(products)
    one = _one_leaf_per_product(leaves).withColumnRenamed("id_producto", "option_product") \
        .withColumnRenamed("leaf", "option_leaf")
    rows = sellable.select(CO, "id_sucursal", "id_producto").distinct().join(
        opts, [CO, "id_producto"]).join(one, [CO, "id_sucursal", "option_product"], "left")
    opt = F.struct(F.col("opt"), F.struct(
        F.col("option_leaf").alias("product"), F.col("price"),
        F.col("option_product").alias("id_product"), F.col("quantity"), F.col("alias")
    ).alias("o"))
    per_group = rows.groupBy(CO, "id_sucursal", "id_producto", "grp").agg(
        F.first("title").alias("title"), F.first("multiple_choices").alias("multiple_choices"),
        F.first("maximum_options").alias("maximum_options"),
        F.first("minimum_options").alias("minimum_options"),
        F.first("display_order").alias("order"), F.first("group_type").alias("type"),
        F.array_sort(F.collect_list(F.when(F.col("opt").isNotNull(), opt))).alias("opts"))
    grp = F.struct(F.col("grp"), F.struct(
        "title", "multiple_choices", "maximum_options", "minimum_options", "order", "type",
        F.transform("opts", lambda x: x["o"]).alias("options")).alias("g"))
    return per_group.groupBy(CO, "id_sucursal", "id_producto").agg(
        F.transform(F.array_sort(F.collect_list(grp)), lambda x: x["g"])
        .alias("configuration_compound_dynamic"))


def ingredients(compound_config: DataFrame, products: DataFrame, branch_rows: DataFrame,
                leaves: DataFrame) -> DataFrame:
    """``configuration_compound`` per compound row: ingredients by config row id."""
    bom = C.bill_of_materials(compound_config, products, branch_rows, leaves)
    one = _one_leaf_per_product(leaves).withColumnRenamed("id_producto", "id_ingrediente")
    j = bom.join(one, [CO, "id_sucursal", "id_ingrediente"], "left")
    item = F.struct(F.col("id_config"), F.struct(
        F.filter(F.array("leaf"), lambda x: x.isNotNull()).alias("product"),
        F.col("quantity"), F.col("id_ingrediente").alias("id_product"),
        F.col("id_producto_compuesto").alias("id_product_compound")).alias("i"))
    return j.groupBy(CO, "id_sucursal", F.col("id_producto_compuesto").alias("id_producto")).agg(
        F.transform(F.array_sort(F.collect_list(item)), lambda x: x["i"])
        .alias("configuration_compound"))


def presentations(products: DataFrame) -> DataFrame:
    """``presentations`` per product: packs in JSON order with their price tiers."""
    packs = C.parse_packs(products)
    pack = F.struct(F.col("pack"), F.struct(
        F.col("pack").alias("id"), "name", "favorite", "barcode", "equivalence",
        F.transform("tiers", lambda t: F.struct(t["qty_from"].alias("qty_from"),
                                                t["qty_to"].alias("qty_to"),
                                                t["price"].alias("price")))
        .alias("price_variation")).alias("p"))
    return packs.groupBy(CO, "id_producto").agg(
        F.transform(F.array_sort(F.collect_list(pack)), lambda x: x["p"]).alias("presentations"))


def _json_errors() -> Column:
    bad_opts = (F.col("configuracion_dinamica").isNotNull()
                & F.try_parse_json("configuracion_dinamica").isNull())
    bad_packs = (F.col("presentaciones").isNotNull()
                 & F.try_parse_json("presentaciones").isNull())
    errs = F.array_compact(F.array(F.when(bad_opts, F.lit("configuracion_dinamica")),
                                   F.when(bad_packs, F.lit("presentaciones"))))
    return F.when(F.size(errs) > 0, errs)


def product_catalog(branch_rows: DataFrame, products: DataFrame, categories: DataFrame,
                    taxes: DataFrame, brands: DataFrame, parties: DataFrame,
                    branches: DataFrame, compound_config: DataFrame | None = None,
                    images: DataFrame | None = None, catalog_name: str | None = None
                    ) -> DataFrame:
    """One nested document per sellable product and branch.

    Product type: a compound with option JSON stays ``COMPOUND`` and gets option groups and
    ingredients; a compound without it becomes ``STANDARD``; a ``STANDARD`` product with pack JSON
    (even ``[]``) becomes ``PRESENTATION``. Malformed JSON leaves its array null and is named in
    ``json_errors`` instead of failing the run.
    """
    base = C.catalog_base(branch_rows, products, categories, taxes, brands, parties)
    leaves = staged(leaf_documents(base, branches, products, categories, images, catalog_name), "catalog-leaves")
    sellable = leaves.where((F.col("es_ingrediente") == 0) & C.named())
    groups = option_groups(products, sellable, leaves)
    key = [CO, "id_sucursal", "id_producto"]
    docs = sellable.join(groups, key, "left").join(presentations(products), [CO, "id_producto"],
                                                   "left")
    if compound_config is None:
        compound_config = products.sparkSession.createDataFrame([], COMPOUND_CONFIG_SCHEMA)
    docs = docs.join(ingredients(compound_config, products, branch_rows, leaves), key,
                     "left")
    compound = (F.col("id_tipo_producto") == 2) & F.col("configuracion_dinamica").isNotNull()
    standard = ~F.coalesce(compound, F.lit(False))
    ptype = (F.when(compound, F.lit("COMPOUND"))
             .when(F.col("presentaciones").isNotNull(), F.lit("PRESENTATION"))
             .otherwise(F.lit("STANDARD")))
    doc = F.col("leaf").withField("product_type", ptype)
    return docs.select(
        CO, "id_sucursal", "id_producto", "id",
        doc.alias("product"),
        F.when(compound, F.col("configuration_compound_dynamic"))
        .alias("configuration_compound_dynamic"),
        F.when(compound, F.coalesce("configuration_compound", F.array().cast(
            docs.schema["configuration_compound"].dataType))).alias("configuration_compound"),
        F.when(standard & F.try_parse_json("presentaciones").isNotNull(), F.coalesce(
            "presentations", F.array().cast(docs.schema["presentations"].dataType)))
        .alias("presentations"),
        _json_errors().alias("json_errors"))
