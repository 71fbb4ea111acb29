"""Route JSON records to outputs by message type."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

Routes = Mapping[str, Sequence[int]]

# Two routing schemes, by type and by subject. Each maps an output name to the message types it receives.
ROUTES_BY_TYPE: Routes = {
    "ais.type1": (1, 2, 3),
    "ais.type5": (5,),
    "ais.type18": (18, 19),
    "ais.type24": (24,),
    "ais.type27": (27,),
}
ROUTES_BY_SUBJECT: Routes = {
    "ais.pos.class-a": (1, 2, 3, 27),
    "ais.pos.class-b": (18, 19),
    "ais.static": (24,),
    "ais.voyage": (5,),
    "ais.binary": (6, 8),
}
DEAD_LETTER_ROUTE = "ais.router.dlq"
POSITION_ROUTES = ("ais.type1", "ais.type18", "ais.type27")
POSITION_SUBJECTS = ("ais.pos.class-a", "ais.pos.class-b")
STATIC_ROUTES = ("ais.type5", "ais.type24")


def with_route(parsed_df: DataFrame, routes: Routes) -> DataFrame:
    """Add a ``route`` to each parsed message, and a ``reason`` for those sent to the dead-letter route."""
    route = when(col("corrupt"), lit(None).cast("string"))
    for name, message_types in routes.items():
        route = route.when(col("message_id").isin(*message_types), name)
    reason = (
        when(col("corrupt"), "CORRUPT")
        .when(isnull("message_id"), "NO_TYPE")
        .when(route.isNull(), "UNKNOWN_TYPE")
    )
    return parsed_df.withColumns(
        {"route": coalesce(route, lit(DEAD_LETTER_ROUTE)), "reason": reason}
    )
