"""Graph analytics: management chains, duplicate accounts, book influence and reader communities."""

from lendlake.plans.networks.people import linked_member_accounts, management_chains
from lendlake.plans.networks.reading import book_influence, reader_communities

__all__ = [
    "book_influence",
    "linked_member_accounts",
    "management_chains",
    "reader_communities",
]
