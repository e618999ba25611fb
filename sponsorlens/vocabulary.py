"""Fixed business labels, in title case to match the cleaned data."""

AWARENESS = "Awareness"
REACH = "Reach"
ENGAGEMENT = "Engagement"
LEAD_GENERATION = "Lead Generation"
CONVERSION = "Conversion"
GOALS = (AWARENESS, REACH, ENGAGEMENT, LEAD_GENERATION, CONVERSION)

# Compatible campaign types for each goal.
CAMPAIGN_TYPES_BY_GOAL = {
    AWARENESS: ("Sponsored Post", "Brand Ambassador", "Paid Partnership"),
    REACH: ("Sponsored Post", "Paid Partnership", "Boosted Content"),
    ENGAGEMENT: ("Giveaway", "Challenge", "Interactive Post", "Sponsored Post"),
    LEAD_GENERATION: ("Affiliate", "Discount Code", "Sign-Up Drive"),
    CONVERSION: ("Affiliate", "Product Review", "Limited Offer", "Discount Code"),
}

# Compatible content types for each goal.
CONTENT_TYPES_BY_GOAL = {
    AWARENESS: ("Reel", "Story", "Video", "Post"),
    REACH: ("Reel", "Story", "Video", "Post"),
    ENGAGEMENT: ("Reel", "Story", "Live", "Post", "Challenge"),
    LEAD_GENERATION: ("Post", "Story", "Blog", "Reel"),
    CONVERSION: ("Product Review", "Reel", "Video", "Blog", "Post"),
}

# Compatible brand industries for each creator niche.
INDUSTRIES_BY_NICHE = {
    "Beauty": ("Beauty", "Health", "Fashion"),
    "Fitness": ("Fitness", "Health", "Food & Beverage"),
    "Gaming": ("Gaming", "Tech"),
    "Tech": ("Gaming", "Tech"),
    "Food": ("Food & Beverage", "Health"),
    "Travel": ("Travel", "Fashion", "Food & Beverage"),
    "Fashion": ("Fashion", "Beauty"),
    "Lifestyle": ("Beauty", "Fashion", "Health", "Food & Beverage"),
}
