"""Channel and category constants that define the layout of features, scores and reports."""

# Marketing channels. Their order sets column order and breaks ties between rule scores.
CHANNELS = (
    "Email",
    "Facebook",
    "Instagram",
    "Google Ads",
    "Organic Search",
    "Direct",
    "YouTube",
)

# The classifier uses alphabetical order for class indices and tie-breaking.
SORTED_CHANNELS = tuple(sorted(CHANNELS))

# Categories of the social, content and email logs.
PLATFORMS = ("Facebook", "Instagram", "Twitter", "YouTube", "LinkedIn")
CONTENT_TYPES = ("blog", "ebook", "case_study", "webinar", "video")
EMAIL_EVENT_TYPES = ("sent", "opened", "clicked")

# CRM fields treated as unordered categorical features.
CATEGORICAL_FEATURES = (
    "customer_segment",
    "acquisition_channel",
    "customer_status",
    "gender",
)


def column_key(name: str) -> str:
    """Format a channel or category name for use in column names."""
    return name.replace(" ", "_")
