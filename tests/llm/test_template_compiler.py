"""Test constant-folded, compiled templates against a plain AST interpreter on synthetic turns."""

from hypothesis import given, settings
from hypothesis import strategies as st

from funnelhouse.llm import template_syntax as syntax
from funnelhouse.llm.template_compiler import compile_template

CONSTANTS = {"mark": "#", "a": "", "b": 2}


def format_strategy(formats, *arg_strategies):
    return st.builds(str.format, st.sampled_from(formats), *arg_strategies)


def template_body_strategy(*names):
    atoms = st.sampled_from(
        ["0", "7", "''", "' x '", "true", "none", *CONSTANTS, *names]
    )
    expr_formats = [
        "({} ~ {})",
        "({} == {})",
        "({} and {})",
        "({} or {})",
        "(not {})",
        "({} if {})",
    ]
    expr_formats += [
        "({} if {} else {})",
        "({} | upper)",
        "({} | trim | length % 2)",
        "({} in [{}, {}])",
    ]
    expressions = st.recursive(
        atoms,
        lambda inner: format_strategy(expr_formats, inner, inner, inner),
        max_leaves=6,
    )
    statement_formats = [
        "so ",
        "{{{{ {} }}}}",
        "{{% set a = {} %}}",
        "{{% set b = {} %}}",
        "{{{{ a ~ b }}}}",
    ]
    block_formats = [
        "{1}{2}",
        "{{% if {} %}}{}{{% else %}}{}{{% endif %}}",
        "{{% if {} %}}{}{{% endif %}}{}",
        "{{% generation %}}{1}{{% endgeneration %}}{2}",
    ]
    return st.recursive(
        format_strategy(statement_formats, expressions),
        lambda inner: format_strategy(block_formats, expressions, inner, inner),
        max_leaves=6,
    )


def evaluate_expression(expression, scope):
    match expression:
        case syntax.Constant(value):
            return value
        case syntax.Name(name):
            return scope[name]
        case syntax.Conditional(test, then, otherwise):
            return evaluate_expression(
                then if evaluate_expression(test, scope) else otherwise, scope
            )
        case syntax.Apply(function, arguments):
            return function(
                *(evaluate_expression(argument, scope) for argument in arguments)
            )


def interpret(body, scope, messages, in_generation=False):
    """Yield each output character and whether the loss mask covers it."""
    for statement in body:
        match statement:
            case syntax.Output(value):
                yield from (
                    (char, in_generation)
                    for char in syntax.to_text(evaluate_expression(value, scope))
                )
            case syntax.Assign(name, value):
                scope[name] = evaluate_expression(value, scope)
            case syntax.Branch(test, then, otherwise):
                branch = then if evaluate_expression(test, scope) else otherwise
                yield from interpret(branch, scope, messages, in_generation)
            case syntax.Generation(inner_body):
                yield from interpret(inner_body, scope, messages, True)
            case syntax.MessageLoop(name, inner_body):
                for index, message in enumerate(messages, 1):
                    loop = {
                        "index": index,
                        "first": index == 1,
                        "last": index == len(messages),
                    }
                    yield from interpret(
                        inner_body, scope | {name: message, "loop": loop}, messages
                    )


@given(
    st.tuples(
        template_body_strategy(),
        template_body_strategy("m.content", "loop.index", "loop.first", "loop.last"),
        template_body_strategy(),
    ),
    st.lists(st.sampled_from(["", "hi", " é "]), min_size=1, max_size=4),
    st.integers(1, 4),
)
@settings(deadline=None, max_examples=200)
def test_compiled_template_matches_interpreter_for_any_chunk_size(
    template_parts, contents, turns_per_chunk
):
    source = "{}{{% for m in messages %}}{}{{% endfor %}}{}".format(*template_parts)
    messages = [{"role": "user", "content": content} for content in contents]
    template = compile_template(source, CONSTANTS)
    rendered = []
    for start in range(0, len(messages), turns_per_chunk):
        output = template.render(
            messages[start : start + turns_per_chunk], start, len(messages)
        )
        mask_positions = {pos for span in output.generated for pos in range(*span)}
        rendered += [
            (char, pos in mask_positions)
            for pos, char in enumerate("".join(output.pieces))
        ]
    assert rendered == list(interpret(syntax.parse(source), dict(CONSTANTS), messages))
