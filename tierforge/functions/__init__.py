"""Column builders: pure, row-local expressions that stay inside codegen."""

from tierforge.functions.columns import (
    bucketise, clean_category, flag, nan_to_null, price_tier, tier_label, strip_unicode,
)
