"""Domain constants. All values are compared by exact string match."""

# Event types.
VIEW = "product_view"
CART = "add_to_cart"
REMOVE = "remove_from_cart"
CHECKOUT = "checkout_started"
PURCHASE = "purchase"
EVENT_TYPES = (VIEW, CART, REMOVE, CHECKOUT, PURCHASE)

# Funnel stages in order, with their dashboard labels and count column names.
STAGES = (VIEW, CART, CHECKOUT, PURCHASE)
STAGE_LABELS = {
    VIEW: "1. Views",
    CART: "2. Carts",
    CHECKOUT: "3. Checkouts",
    PURCHASE: "4. Purchases",
}
STAGE_COUNTS = {
    VIEW: "view_count",
    CART: "cart_count",
    CHECKOUT: "checkout_count",
    PURCHASE: "purchase_count",
}
STAGE_USERS = {
    VIEW: "viewers",
    CART: "carters",
    CHECKOUT: "checkout_users",
    PURCHASE: "purchasers",
}

# Intent tiers.
VERY_HIGH_INTENT = "Very High Intent"
HIGH_INTENT = "High Intent"
LOW_INTENT = "Low Intent"
CONVERTED = "Converted"
TIERS = (VERY_HIGH_INTENT, HIGH_INTENT, LOW_INTENT, CONVERTED)

# Message types.
DISCOUNT = "discount"
NUDGE = "nudge"
SKIP = "skip"

# Channels.
EMAIL = "email"
SMS = "sms"
WHATSAPP = "whatsapp"
CHANNELS = (EMAIL, SMS, WHATSAPP)

# The notification log marks a failed send with a channel tag suffix and a trailing error line in the message.
FAILED_SUFFIX = "-FAILED"
ERROR_MARKER = "\nERROR: "

# Columns passed as arguments to the language model.
PROMPT_COLUMNS = ["system_prompt", "user_prompt"]

# Behaviour summaries and offers are keyed by user and product.
PAIR_KEY = ["user_id", "product_id"]

# The key includes user_id because one session ID can span two users, before and after sign-in.
SESSION_KEY = ["session_id", "user_id"]
